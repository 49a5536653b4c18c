-- Each order's latest first-bureau check of its persons made at or before the order.
WITH o AS (SELECT DISTINCT ON (trade_no) * FROM rental_orders WHERE trade_no IS NOT NULL),
cand AS (
  SELECT o.trade_no, c.score, c.dt_created AS check_time, c.report_no, c.dt_expired, o.dt_created AS order_time,
         row_number() OVER (PARTITION BY o.trade_no ORDER BY c.dt_created DESC NULLS LAST, c.report_no NULLS LAST,
                            c.score NULLS LAST) AS rn
  FROM o JOIN (SELECT DISTINCT user_id, risk_user_id FROM identity_map) m ON m.user_id = o.user_id
  JOIN credit_checks c ON c.risk_user_id = m.risk_user_id AND c.source = 'bureau_a' AND c.dt_created <= o.dt_created)
SELECT o.trade_no, c.score, c.check_time,
       CASE WHEN c.trade_no IS NULL THEN NULL ELSE coalesce(c.dt_expired < o.dt_created, false) END AS is_expired
FROM o LEFT JOIN cand c ON c.trade_no = o.trade_no AND c.rn = 1
