-- Devices (kind-qualified, trimmed, non-empty; all-zero advertising ids ignored) used by 3+ accounts.
WITH d AS (
  SELECT user_id, dt_created, 'android' AS device_kind, regexp_replace(android_id, '^\s+|\s+$', '', 'g') AS device_id FROM logins
  UNION ALL SELECT user_id, dt_created, 'imei', regexp_replace(imei, '^\s+|\s+$', '', 'g') FROM logins
  UNION ALL SELECT user_id, dt_created, 'idfa', regexp_replace(idfa, '^\s+|\s+$', '', 'g') FROM logins),
u AS (SELECT * FROM d WHERE device_id IS NOT NULL AND device_id <> ''
      AND NOT (device_kind = 'idfa' AND regexp_full_match(device_id, '[0-]+')))
SELECT device_kind, device_id, count(DISTINCT user_id) AS n_accounts, count(*) AS n_logins,
       min(dt_created) AS first_seen, max(dt_created) AS last_seen
FROM u GROUP BY device_kind, device_id HAVING count(DISTINCT user_id) >= 3
