-- Per agent and week: overdue orders called, and those that paid an instalment within seven days.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_updated DESC) AS rn FROM pay_plan WHERE id IS NOT NULL)
  WHERE rn = 1 AND is_delete <> 1),
calls AS (
  SELECT DISTINCT staff_name, trade_no, note_time FROM order_notes n
  WHERE kind = 'call' AND EXISTS (
    SELECT 1 FROM cur WHERE main_trade_no = n.trade_no AND debit_date < CAST(n.note_time AS DATE)
                        AND (is_finished = 0 OR finished_time > n.note_time))),
paid AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM cur WHERE main_trade_no = c.trade_no AND is_finished = 1 AND finished_time > c.note_time
                        AND finished_time <= c.note_time + INTERVAL 7 DAY) AS paid
  FROM calls c)
SELECT staff_name, CAST(date_trunc('week', note_time) AS DATE) AS week_start, count(DISTINCT trade_no) AS n_orders,
       count(DISTINCT trade_no) FILTER (WHERE paid) AS n_paid,
       count(DISTINCT trade_no) FILTER (WHERE paid) / count(DISTINCT trade_no) AS paid_share
FROM paid GROUP BY ALL
