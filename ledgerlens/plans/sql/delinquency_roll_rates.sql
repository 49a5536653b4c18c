-- Stages of arrears at each month end, and where their orders stand one month end later.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_updated DESC) AS rn FROM pay_plan WHERE id IS NOT NULL)
  WHERE rn = 1 AND is_delete <> 1),
months AS (SELECT last_day(CAST(m AS DATE)) AS m FROM range(TIMESTAMP '2010-01-01', TIMESTAMP '2019-08-01', INTERVAL 1 MONTH) AS r(m)),
first_due AS (SELECT main_trade_no, min(debit_date) AS due FROM cur GROUP BY 1),
oldest AS (
  SELECT f.main_trade_no, m, date_diff('day', min(debit_date) FILTER (
           WHERE is_finished = 0 OR CAST(finished_time AS DATE) > m), m) AS days
  FROM first_due f JOIN months ON due <= m JOIN cur USING (main_trade_no) GROUP BY f.main_trade_no, m),
states AS (
  SELECT main_trade_no, m, CASE WHEN days IS NULL THEN 'paid' WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30'
                                WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE '91+' END AS state
  FROM oldest)
SELECT a.m AS month_end, a.state AS from_state, b.state AS to_state, count(*) AS n_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY a.m, a.state) AS share
FROM states a JOIN states b ON b.main_trade_no = a.main_trade_no AND b.m = last_day(a.m + 1)
WHERE a.state <> 'paid' GROUP BY a.m, a.state, b.state
