-- (order, person) pairs where the person's distinct orders in the 7 days up to the order reach three.
WITH po AS (SELECT DISTINCT o.trade_no, m.risk_user_id, o.dt_created
            FROM (SELECT DISTINCT trade_no, user_id, dt_created FROM rental_orders WHERE trade_no IS NOT NULL) o
            JOIN identity_map m ON m.user_id = o.user_id),
c AS (SELECT a.trade_no, a.risk_user_id, a.dt_created, count(DISTINCT b.trade_no) AS n_orders_7d
      FROM po a JOIN po b ON b.risk_user_id = a.risk_user_id
       AND b.dt_created > a.dt_created - INTERVAL 7 DAY AND b.dt_created <= a.dt_created
      GROUP BY ALL)
SELECT * FROM c WHERE n_orders_7d >= 3
