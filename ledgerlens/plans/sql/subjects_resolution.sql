-- Each order of the book resolved to its account and the person(s) the identity bridge maps it to.
SELECT o.trade_no AS request_trade_no, o.user_id, m.risk_user_id
FROM rental_orders o
LEFT JOIN identity_map m ON o.user_id = m.user_id
WHERE o.trade_no IS NOT NULL
