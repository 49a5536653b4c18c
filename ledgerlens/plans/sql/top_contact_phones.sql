-- The 100 normalised contact phones listed by the most distinct persons (ties by phone).
WITH n AS (SELECT risk_user_id, regexp_replace(contact_phone, '[^0-9]', '', 'g') AS d FROM phone_contacts
           WHERE risk_user_id IS NOT NULL),
p AS (SELECT DISTINCT risk_user_id, nullif(CASE WHEN length(d) = 13 AND starts_with(d, '86') THEN substr(d, 3) ELSE d END, '') AS phone FROM n),
c AS (SELECT phone, count(*) AS est_persons FROM p WHERE phone IS NOT NULL GROUP BY phone)
SELECT phone, est_persons, CAST(row_number() OVER (ORDER BY est_persons DESC, phone) AS INTEGER) AS rank
FROM c ORDER BY est_persons DESC, phone LIMIT 100
