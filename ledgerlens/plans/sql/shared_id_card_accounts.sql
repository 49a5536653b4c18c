-- Normalised national IDs (trimmed, upper-cased) on 2+ accounts, and the persons of those accounts.
WITH ids AS (SELECT DISTINCT upper(regexp_replace(identi_card, '^\s+|\s+$', '', 'g')) AS id_card, id_user
             FROM user_details WHERE id_user IS NOT NULL),
shared AS (SELECT id_card, count(*) AS n_accounts FROM ids WHERE id_card IS NOT NULL AND id_card <> ''
           GROUP BY id_card HAVING count(*) >= 2)
SELECT s.id_card, s.n_accounts,
       (SELECT count(DISTINCT m.risk_user_id) FROM ids JOIN identity_map m ON m.user_id = ids.id_user
        WHERE ids.id_card = s.id_card) AS n_persons
FROM shared s
