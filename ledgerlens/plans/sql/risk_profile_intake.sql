-- Every stored profile flagged valid when it is one complete strict JSON object.
SELECT uid, dt_created, content,
       coalesce(CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{[\s\S]*\}\s*$')
                     THEN json_type(CAST(content AS JSON)) = 'OBJECT' END, false) AS is_valid
FROM risk_profiles
