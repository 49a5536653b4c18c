-- Current state after applying every instalment version as a stream: the greatest dt_updated per id.
SELECT id, main_trade_no, installment, debit_date, finished_time, overdue_days, is_finished, is_delete, dt_updated
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_updated DESC) AS rn FROM pay_plan WHERE id IS NOT NULL)
WHERE rn = 1
