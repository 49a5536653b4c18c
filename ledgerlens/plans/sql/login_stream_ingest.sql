-- Every distinct login event (all columns but etl_time, NULLs equal) with its earliest arrival.
SELECT user_id, dt_created, model_type, android_id, imei, idfa, ip, country, province, city, isp, type,
       min(etl_time) AS etl_time
FROM logins GROUP BY ALL
