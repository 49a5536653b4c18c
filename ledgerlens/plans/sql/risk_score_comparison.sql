-- Coverage and AUC of each risk score as known at order time, pairing every good with every bad order.
WITH o AS (SELECT DISTINCT ON (trade_no) trade_no, user_id, dt_created FROM rental_orders WHERE trade_no IS NOT NULL),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_updated DESC) AS rn FROM pay_plan WHERE id IS NOT NULL)
  WHERE rn = 1 AND is_delete <> 1),
f AS (SELECT o.*, is_bad FROM o JOIN (
        SELECT main_trade_no AS trade_no, bool_or(is_finished = 0 AND overdue_days >= 30) AS is_bad FROM cur GROUP BY 1) USING (trade_no)),
person_records AS (
  SELECT source AS score_name, risk_user_id AS owner, dt_created AS t, CAST(score AS DOUBLE) AS score FROM credit_checks
  UNION ALL
  SELECT 'profile', uid, dt_created, TRY_CAST(json_extract_string(CASE json_type(g) WHEN 'VARCHAR' THEN CAST(g ->> '$' AS JSON) ELSE g END, '$.sn_score') AS DOUBLE)
  FROM (SELECT uid, dt_created, CASE WHEN json_valid(content) THEN json_extract(content, '$.risk_social_network') END AS g FROM risk_profiles)),
known AS (
  SELECT r.score_name, f.trade_no, f.is_bad, r.t, r.score
  FROM f JOIN identity_map m ON m.user_id = f.user_id JOIN person_records r ON r.owner = m.risk_user_id AND r.t <= f.dt_created
  UNION ALL
  SELECT 'partner', f.trade_no, f.is_bad, a.dt_created, TRY_CAST(regexp_extract(a.zm_scope, '[0-9]+') AS DOUBLE)
  FROM f JOIN account_credit a ON a.user_id = f.user_id AND a.dt_created <= f.dt_created),
scored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_name, trade_no ORDER BY t DESC, score NULLS LAST) AS rn FROM known)
  WHERE rn = 1 AND score IS NOT NULL),
names AS (SELECT unnest(['scorecard', 'bureau_a', 'bureau_b', 'profile', 'partner']) AS score_name)
SELECT n.score_name, (SELECT count(*) FROM scored s WHERE s.score_name = n.score_name) AS n_scored,
       (SELECT count(*) FROM scored s WHERE s.score_name = n.score_name AND is_bad) AS n_bad,
       (SELECT count(*) FROM scored s WHERE s.score_name = n.score_name) / (SELECT count(*) FROM f) AS coverage,
       (SELECT avg(CASE WHEN g.score > b.score THEN 1.0 WHEN g.score = b.score THEN 0.5 ELSE 0 END)
        FROM scored g JOIN scored b ON b.score_name = g.score_name
        WHERE g.score_name = n.score_name AND NOT g.is_bad AND b.is_bad) AS auc
FROM names n
