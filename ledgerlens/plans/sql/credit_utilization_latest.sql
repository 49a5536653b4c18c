-- Each person's latest scorecard credit line and the used share of it.
SELECT risk_user_id, dt_created, evaluate_credit, use_credit,
       CASE WHEN evaluate_credit IS NULL OR use_credit IS NULL OR evaluate_credit = 0 THEN NULL
            ELSE CAST(use_credit AS DOUBLE) / CAST(evaluate_credit AS DOUBLE) END AS utilization
FROM (SELECT *, row_number() OVER (PARTITION BY risk_user_id ORDER BY dt_created DESC NULLS LAST, report_no NULLS LAST) AS rn
      FROM credit_checks WHERE source = 'scorecard' AND risk_user_id IS NOT NULL) WHERE rn = 1
