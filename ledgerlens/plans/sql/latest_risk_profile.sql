-- Each person's latest stored risk profile; ties go to the smallest content.
SELECT uid, dt_created, content FROM (
  SELECT uid, dt_created, content,
         row_number() OVER (PARTITION BY uid ORDER BY dt_created DESC NULLS LAST, content NULLS LAST) AS rn
  FROM risk_profiles WHERE uid IS NOT NULL) WHERE rn = 1
