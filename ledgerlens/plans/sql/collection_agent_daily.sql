-- Calls (exact repeats once) and distinct orders called per agent and day.
WITH c AS (SELECT DISTINCT * FROM order_notes WHERE kind = 'call')
SELECT staff_name, CAST(note_time AS DATE) AS call_date, count(*) AS n_calls, count(DISTINCT trade_no) AS n_orders
FROM c GROUP BY staff_name, CAST(note_time AS DATE)
