-- Paid-off orders (every current instalment finished with a time) still called after the payoff.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_updated DESC) AS rn FROM pay_plan WHERE id IS NOT NULL)
  WHERE rn = 1 AND is_delete <> 1),
paid AS (SELECT main_trade_no AS trade_no, max(finished_time) AS paid_off_time FROM cur GROUP BY main_trade_no
         HAVING bool_and(is_finished = 1 AND finished_time IS NOT NULL)),
calls AS (SELECT DISTINCT * FROM order_notes WHERE kind = 'call')
SELECT p.trade_no, p.paid_off_time, count(*) AS n_calls_after, max(c.note_time) AS last_call_time
FROM paid p JOIN calls c ON c.trade_no = p.trade_no AND c.note_time > p.paid_off_time
GROUP BY p.trade_no, p.paid_off_time
