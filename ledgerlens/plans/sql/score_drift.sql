-- Population stability index of each month's risk scores against those of 2017, and the share without a score.
WITH r AS (
  SELECT source AS score_name, dt_created AS t, CAST(score AS DOUBLE) AS score FROM (SELECT DISTINCT * FROM credit_checks)
  WHERE source IN ('scorecard', 'bureau_a', 'bureau_b')
  UNION ALL
  SELECT 'profile', dt_created, TRY_CAST(json_extract_string(CASE json_type(g) WHEN 'VARCHAR' THEN CAST(g ->> '$' AS JSON) ELSE g END, '$.sn_score') AS DOUBLE)
  FROM (SELECT dt_created, CASE WHEN json_valid(content) THEN json_extract(content, '$.risk_social_network') END AS g
        FROM (SELECT DISTINCT * FROM risk_profiles))
  UNION ALL
  SELECT 'partner', dt_created, TRY_CAST(regexp_extract(zm_scope, '[0-9]+') AS DOUBLE) FROM (SELECT DISTINCT * FROM account_credit)),
base AS (SELECT score_name, score FROM r WHERE year(t) = 2017 AND score IS NOT NULL),
ranked AS (SELECT DISTINCT score_name, score, count(*) OVER (PARTITION BY score_name ORDER BY score) AS upto,
                  count(*) OVER (PARTITION BY score_name) AS total FROM base),
cuts AS (SELECT score_name, k, min(score) AS cut FROM ranked, range(1, 10) AS ks(k) WHERE upto * 10 >= total * k GROUP BY 1, 2),
months AS (SELECT score_name, strftime(t, '%Y-%m') AS month, count(*) AS n_records, count(score) AS n_scored
           FROM r WHERE t >= TIMESTAMP '2018-01-01' GROUP BY 1, 2),
placed AS (SELECT score_name, CASE WHEN year(t) = 2017 THEN 'base' ELSE strftime(t, '%Y-%m') END AS month,
                  (SELECT count(*) FROM cuts c WHERE c.score_name = r.score_name AND c.cut < r.score) AS class
           FROM r WHERE t >= TIMESTAMP '2017-01-01' AND score IS NOT NULL),
counts AS (SELECT score_name, month, class, count(*) AS n FROM placed GROUP BY ALL),
shares AS (
  SELECT m.score_name, m.month, greatest(coalesce(a.n, 0) / m.n_scored, 0.0001) AS p,
         greatest(coalesce(b.n, 0) / (SELECT count(*) FROM base WHERE base.score_name = m.score_name), 0.0001) AS q
  FROM months m CROSS JOIN range(0, 10) AS ks(k)
  LEFT JOIN counts a ON a.score_name = m.score_name AND a.month = m.month AND a.class = k
  LEFT JOIN counts b ON b.score_name = m.score_name AND b.month = 'base' AND b.class = k
  WHERE m.n_scored > 0 AND m.score_name IN (SELECT score_name FROM base))
SELECT m.score_name, m.month, m.n_records, 1 - m.n_scored / m.n_records AS missing_share,
       (SELECT sum((p - q) * ln(p / q)) FROM shares s WHERE s.score_name = m.score_name AND s.month = m.month) AS psi
FROM months m
