-- Per order: its persons and the distinct orders and accounts that share one of them (one hop).
WITH o AS (SELECT DISTINCT trade_no, user_id FROM rental_orders WHERE trade_no IS NOT NULL),
op AS (SELECT DISTINCT o.trade_no, o.user_id, m.risk_user_id FROM o JOIN identity_map m ON o.user_id = m.user_id),
rel AS (SELECT a.trade_no, b.trade_no AS t2, b.user_id AS u2 FROM op a JOIN op b ON a.risk_user_id = b.risk_user_id)
SELECT t.trade_no,
       (SELECT count(DISTINCT risk_user_id) FROM op WHERE op.trade_no = t.trade_no) AS n_persons,
       coalesce((SELECT count(DISTINCT t2) FROM rel WHERE rel.trade_no = t.trade_no), 0) AS n_related_orders,
       coalesce((SELECT count(DISTINCT u2) FROM rel WHERE rel.trade_no = t.trade_no), 0) AS n_related_accounts
FROM (SELECT DISTINCT trade_no FROM o) t
