-- Per person: distinct normalised contact phones, and those registered to an account not mapped to the person.
WITH norm AS (
  SELECT risk_user_id, regexp_replace(contact_phone, '[^0-9]', '', 'g') AS d FROM phone_contacts WHERE risk_user_id IS NOT NULL),
phones AS (SELECT DISTINCT risk_user_id,
                  nullif(CASE WHEN length(d) = 13 AND starts_with(d, '86') THEN substr(d, 3) ELSE d END, '') AS phone FROM norm),
regd AS (SELECT regexp_replace(regphone, '[^0-9]', '', 'g') AS d, id_user FROM user_details WHERE id_user IS NOT NULL),
reg AS (SELECT DISTINCT nullif(CASE WHEN length(d) = 13 AND starts_with(d, '86') THEN substr(d, 3) ELSE d END, '') AS phone, id_user FROM regd),
known AS (
  SELECT DISTINCT p.risk_user_id, p.phone FROM phones p JOIN reg r ON r.phone = p.phone
  WHERE NOT EXISTS (SELECT 1 FROM identity_map m WHERE m.user_id = r.id_user AND m.risk_user_id = p.risk_user_id))
SELECT pp.risk_user_id,
       (SELECT count(DISTINCT phone) FROM phones WHERE phones.risk_user_id = pp.risk_user_id) AS n_contacts,
       (SELECT count(*) FROM known WHERE known.risk_user_id = pp.risk_user_id) AS n_known
FROM (SELECT DISTINCT risk_user_id FROM phone_contacts WHERE risk_user_id IS NOT NULL) pp
