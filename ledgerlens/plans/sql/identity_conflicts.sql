-- Accounts mapped to two or more distinct persons, with those persons ascending.
SELECT user_id, count(DISTINCT risk_user_id) AS n_persons, list_sort(list(DISTINCT risk_user_id)) AS persons
FROM identity_map WHERE user_id IS NOT NULL AND risk_user_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT risk_user_id) >= 2
