-- Orders without deposit and the mean frozen share per decoded sales channel.
WITH o AS (SELECT DISTINCT ON (trade_no) * FROM rental_orders WHERE trade_no IS NOT NULL)
SELECT CASE WHEN channel_id = 9 THEN '花呗' WHEN channel_id = 10 THEN '芝麻' WHEN channel_id = 19 THEN 'ios'
            WHEN channel_id = 22 THEN '安卓' WHEN channel_id IN (31,33,34,36,37,39,46,50) THEN '小程序'
            ELSE '其他' END AS channel_name,
       count(*) AS n_orders, count(*) FILTER (WHERE freeze_cash = 0) AS n_no_deposit,
       avg(CASE WHEN cash IS NULL OR cash = 0 OR freeze_cash IS NULL THEN NULL
                ELSE sign(freeze_cash) * sign(cash) *
                     ((20000 * abs(CAST(freeze_cash * 100 AS HUGEINT)) + abs(CAST(cash * 100 AS HUGEINT)))
                      // (2 * abs(CAST(cash * 100 AS HUGEINT)))) / 10000.0 END) AS avg_freeze_rate
FROM o GROUP BY ALL
