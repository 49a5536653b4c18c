-- Orders within seven days of a login on a phone that is new to the account.
WITH l AS (
  SELECT DISTINCT user_id, dt_created AS t, list_filter([
           'android:' || nullif(regexp_replace(android_id, '^\s+|\s+$', '', 'g'), ''),
           'imei:' || nullif(regexp_replace(imei, '^\s+|\s+$', '', 'g'), ''),
           CASE WHEN NOT regexp_full_match(regexp_replace(idfa, '^\s+|\s+$', '', 'g'), '[0-]*')
                THEN 'idfa:' || regexp_replace(idfa, '^\s+|\s+$', '', 'g') END], lambda d: d IS NOT NULL) AS devices
  FROM logins),
d AS (SELECT * FROM l WHERE len(devices) > 0),
fresh AS (
  SELECT DISTINCT user_id, t FROM d
  WHERE EXISTS (SELECT 1 FROM d e WHERE e.user_id = d.user_id AND e.t < d.t)
    AND NOT EXISTS (SELECT 1 FROM d e WHERE e.user_id = d.user_id AND e.t < d.t AND list_has_any(e.devices, d.devices)))
SELECT o.trade_no, o.user_id, o.dt_created, max(t) AS login_time, count(*) AS n_logins
FROM (SELECT DISTINCT trade_no, user_id, dt_created FROM rental_orders WHERE trade_no IS NOT NULL) o
JOIN fresh f ON f.user_id = o.user_id AND f.t BETWEEN o.dt_created - INTERVAL 7 DAY AND o.dt_created
GROUP BY 1, 2, 3
