-- Current instalment state per order at 2019-08-14: latest version per id, soft deletions dropped.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_updated DESC) AS rn FROM pay_plan WHERE id IS NOT NULL)
  WHERE rn = 1 AND is_delete <> 1)
SELECT main_trade_no, count(*) AS n_instalments,
       count(*) FILTER (WHERE debit_date < DATE '2019-08-14') AS n_due,
       count(*) FILTER (WHERE is_finished = 1) AS n_paid,
       count(*) FILTER (WHERE is_finished = 0 AND overdue_days > 0) AS n_overdue,
       CAST(coalesce(max(overdue_days), 0) AS INTEGER) AS max_overdue_days,
       min(debit_date) FILTER (WHERE is_finished = 0 AND debit_date < DATE '2019-08-14') AS first_unpaid_due
FROM cur GROUP BY main_trade_no
