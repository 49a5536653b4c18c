-- Normalised registered phones (digits only, leading 86 of a 13-digit number dropped) on 2+ accounts.
WITH d AS (SELECT regexp_replace(regphone, '[^0-9]', '', 'g') AS digits, id_user FROM user_details),
n AS (SELECT DISTINCT CASE WHEN length(digits) = 13 AND starts_with(digits, '86') THEN substr(digits, 3) ELSE digits END AS phone,
             id_user FROM d WHERE id_user IS NOT NULL)
SELECT phone, count(*) AS n_accounts, list_sort(list(id_user)) AS accounts
FROM n WHERE phone IS NOT NULL AND phone <> '' GROUP BY phone HAVING count(*) >= 2
