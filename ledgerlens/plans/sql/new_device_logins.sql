-- First login time and login count of every account on every usable device.
WITH d AS (
  SELECT user_id, dt_created, 'android' AS device_kind, regexp_replace(android_id, '^\s+|\s+$', '', 'g') AS device_id FROM logins
  UNION ALL SELECT user_id, dt_created, 'imei', regexp_replace(imei, '^\s+|\s+$', '', 'g') FROM logins
  UNION ALL SELECT user_id, dt_created, 'idfa', regexp_replace(idfa, '^\s+|\s+$', '', 'g') FROM logins)
SELECT user_id, device_kind, device_id, min(dt_created) AS first_seen, count(*) AS n_logins
FROM d WHERE device_id IS NOT NULL AND device_id <> '' AND NOT (device_kind = 'idfa' AND regexp_full_match(device_id, '[0-]+'))
GROUP BY ALL
