-- Account-days with logins from three or more (trimmed, non-empty) provinces.
WITH l AS (SELECT user_id, CAST(dt_created AS DATE) AS login_date,
                  nullif(regexp_replace(province, '^\s+|\s+$', '', 'g'), '') AS province FROM logins)
SELECT user_id, login_date, count(DISTINCT province) AS n_provinces, count(*) AS n_logins
FROM l GROUP BY user_id, login_date HAVING count(DISTINCT province) >= 3
