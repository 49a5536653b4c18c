-- Per person: distinct orders across accounts and the most orders within any 30-day span.
WITH po AS (SELECT DISTINCT m.risk_user_id, o.trade_no, o.dt_created
            FROM rental_orders o JOIN identity_map m ON m.user_id = o.user_id WHERE o.trade_no IS NOT NULL),
w AS (SELECT a.risk_user_id, a.trade_no,
             (SELECT count(*) FROM po b WHERE b.risk_user_id = a.risk_user_id
                AND b.dt_created BETWEEN a.dt_created - INTERVAL 30 DAY AND a.dt_created) AS in_span
      FROM po a)
SELECT risk_user_id, count(*) AS n_orders, max(in_span) AS max_orders_30d FROM w GROUP BY risk_user_id
