-- Share of bad orders per first-bureau score band (hundreds) known at order time.
WITH o AS (SELECT DISTINCT ON (trade_no) * FROM rental_orders WHERE trade_no IS NOT NULL),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_updated DESC) AS rn FROM pay_plan WHERE id IS NOT NULL)
  WHERE rn = 1 AND is_delete <> 1),
f AS (SELECT main_trade_no AS trade_no, bool_or(is_finished = 0 AND overdue_days >= 30) AS is_bad FROM cur GROUP BY 1),
cand AS (
  SELECT o.trade_no, c.score,
         row_number() OVER (PARTITION BY o.trade_no ORDER BY c.dt_created DESC NULLS LAST, c.report_no NULLS LAST,
                            c.score NULLS LAST) AS rn
  FROM o JOIN (SELECT DISTINCT user_id, risk_user_id FROM identity_map) m ON m.user_id = o.user_id
  JOIN credit_checks c ON c.risk_user_id = m.risk_user_id AND c.source = 'bureau_a' AND c.dt_created <= o.dt_created),
j AS (SELECT f.trade_no, f.is_bad, CAST(floor(c.score / 100) * 100 AS INTEGER) AS score_band
      FROM f JOIN o ON o.trade_no = f.trade_no LEFT JOIN cand c ON c.trade_no = f.trade_no AND c.rn = 1)
SELECT score_band, count(*) AS n_orders, count(*) FILTER (WHERE is_bad) AS n_bad,
       count(*) FILTER (WHERE is_bad) / count(*) AS bad_rate
FROM j GROUP BY score_band
