-- De-duplicated login events arriving within three hours of their hour's start, per hour and province.
WITH e AS (SELECT user_id, dt_created, model_type, android_id, imei, idfa, ip, country, province, city, isp, type,
                  min(etl_time) AS etl_time FROM logins GROUP BY ALL)
SELECT date_trunc('hour', dt_created) AS window_start,
       nullif(regexp_replace(province, '^\s+|\s+$', '', 'g'), '') AS province, count(*) AS n_logins
FROM e WHERE etl_time <= date_trunc('hour', dt_created) + INTERVAL 3 HOUR
GROUP BY ALL
