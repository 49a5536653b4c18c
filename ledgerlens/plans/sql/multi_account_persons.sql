-- Persons with two or more accounts, and the distinct orders those accounts placed.
WITH pa AS (SELECT DISTINCT user_id, risk_user_id FROM identity_map),
multi AS (SELECT risk_user_id, count(*) AS n_accounts FROM pa GROUP BY risk_user_id HAVING count(*) >= 2)
SELECT m.risk_user_id, m.n_accounts,
       (SELECT count(DISTINCT o.trade_no) FROM pa JOIN rental_orders o ON o.user_id = pa.user_id
        WHERE pa.risk_user_id = m.risk_user_id) AS n_orders
FROM multi m
