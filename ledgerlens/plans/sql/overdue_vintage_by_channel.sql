-- Share of orders with an unpaid current instalment 30+ days overdue, by channel and order month.
WITH o AS (SELECT DISTINCT ON (trade_no) * FROM rental_orders WHERE trade_no IS NOT NULL),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_updated DESC) AS rn FROM pay_plan WHERE id IS NOT NULL)
  WHERE rn = 1 AND is_delete <> 1),
f AS (SELECT main_trade_no AS trade_no, bool_or(is_finished = 0 AND overdue_days >= 30) AS is_bad FROM cur GROUP BY 1),
j AS (SELECT CASE WHEN channel_id = 9 THEN '花呗' WHEN channel_id = 10 THEN '芝麻' WHEN channel_id = 19 THEN 'ios'
                  WHEN channel_id = 22 THEN '安卓' WHEN channel_id IN (31,33,34,36,37,39,46,50) THEN '小程序'
                  ELSE '其他' END AS channel_name, strftime(o.dt_created, '%Y-%m') AS order_month, f.is_bad
      FROM o JOIN f ON f.trade_no = o.trade_no)
SELECT channel_name, order_month, count(*) AS n_orders, count(*) FILTER (WHERE is_bad) AS n_bad,
       count(*) FILTER (WHERE is_bad) / count(*) AS bad_rate
FROM j GROUP BY ALL
