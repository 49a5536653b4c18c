-- Does each person's latest valid profile name the registered customer?  An asterisk stands for one character.
WITH latest AS (
  SELECT * FROM (SELECT uid, content, row_number() OVER (PARTITION BY uid ORDER BY dt_created DESC NULLS LAST, content NULLS LAST) AS rn
                 FROM risk_profiles WHERE uid IS NOT NULL)
  WHERE rn = 1 AND CASE WHEN json_valid(content) THEN json_type(CAST(content AS JSON)) = 'OBJECT' END),
given AS (
  SELECT uid, nullif(regexp_replace(json_extract_string(content, '$.user_name'), '\s+', '', 'g'), '') AS name,
         regexp_replace(json_extract_string(content, '$.user_phone'), '[^0-9]', '', 'g') AS phone,
         nullif(upper(regexp_replace(json_extract_string(content, '$.user_idcard'), '^\s+|\s+$', '', 'g')), '') AS id_card
  FROM latest),
held AS (
  SELECT DISTINCT risk_user_id AS uid, nullif(regexp_replace(name, '\s+', '', 'g'), '') AS name,
         [regexp_replace(regphone, '[^0-9]', '', 'g'), regexp_replace(sendphone, '[^0-9]', '', 'g')] AS phones,
         nullif(upper(regexp_replace(identi_card, '^\s+|\s+$', '', 'g')), '') AS id_card
  FROM identity_map JOIN user_details ON id_user = user_id),
pairs AS (
  SELECT g.uid,
         length(g.name) = length(h.name) AND len(list_filter(range(1, length(g.name) + 1), lambda i:
           g.name[i] <> h.name[i] AND g.name[i] <> '*' AND h.name[i] <> '*')) = 0 AS same_name,
         length(g.id_card) = length(h.id_card) AND len(list_filter(range(1, length(g.id_card) + 1), lambda i:
           g.id_card[i] <> h.id_card[i] AND g.id_card[i] <> '*' AND h.id_card[i] <> '*')) = 0 AS same_id,
         nullif(CASE WHEN length(g.phone) = 13 AND starts_with(g.phone, '86') THEN substr(g.phone, 3) ELSE g.phone END, '') AS phone,
         list_filter(list_transform(h.phones, lambda p: CASE WHEN length(p) = 13 AND starts_with(p, '86') THEN substr(p, 3) ELSE p END),
                     lambda p: p <> '') AS phones
  FROM given g LEFT JOIN held h USING (uid)),
tests AS (
  SELECT uid, bool_or(same_name) AS name, bool_or(CASE WHEN len(phones) > 0 THEN list_contains(phones, phone) END) AS phone,
         bool_or(same_id) AS id_card
  FROM pairs GROUP BY uid)
SELECT uid AS risk_user_id, CASE name WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unknown' END AS name_check,
       CASE phone WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unknown' END AS phone_check,
       CASE id_card WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unknown' END AS id_check
FROM tests
