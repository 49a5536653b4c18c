-- Approval outcome mix per decoded sales channel, status trimmed and upper-cased.
WITH o AS (SELECT DISTINCT ON (trade_no) * FROM rental_orders WHERE trade_no IS NOT NULL),
c AS (SELECT CASE WHEN channel_id = 9 THEN '花呗' WHEN channel_id = 10 THEN '芝麻' WHEN channel_id = 19 THEN 'ios'
                  WHEN channel_id = 22 THEN '安卓' WHEN channel_id IN (31,33,34,36,37,39,46,50) THEN '小程序'
                  ELSE '其他' END AS channel_name,
             coalesce(nullif(upper(regexp_replace(approve_status, '^\s+|\s+$', '', 'g')), ''), 'UNKNOWN') AS approval
      FROM o)
SELECT channel_name, approval, count(*) AS n_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_name) AS share
FROM c GROUP BY channel_name, approval
