-- Orders on which the order book and the current instalments disagree, one row per finding.
WITH o AS (SELECT DISTINCT ON (trade_no) *, upper(regexp_replace(approve_status, '^\s+|\s+$', '', 'g')) = 'PASS' AS passed
           FROM rental_orders WHERE trade_no IS NOT NULL),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_updated DESC) AS rn FROM pay_plan WHERE id IS NOT NULL)
  WHERE rn = 1 AND is_delete <> 1),
p AS (SELECT main_trade_no AS trade_no, count(*) AS n, count(*) FILTER (WHERE is_finished = 0 AND overdue_days > 0) AS late,
             list_sort(list(installment)) AS numbers FROM cur GROUP BY 1)
SELECT trade_no, 'unknown_order' AS finding, n AS n_instalments, late AS n_overdue FROM p ANTI JOIN o USING (trade_no)
UNION ALL SELECT trade_no, 'no_instalments', 0, 0 FROM o ANTI JOIN p USING (trade_no) WHERE passed AND pre_installments_num > 0
UNION ALL SELECT trade_no, 'wrong_instalments', n, late FROM o JOIN p USING (trade_no)
          WHERE numbers <> range(1, pre_installments_num + 1)
UNION ALL SELECT trade_no, 'status_only_overdue', coalesce(n, 0), 0 FROM o LEFT JOIN p USING (trade_no)
          WHERE status IN (30, 31) AND coalesce(late, 0) = 0
UNION ALL SELECT trade_no, 'repayment_only_overdue', n, late FROM o JOIN p USING (trade_no) WHERE status NOT IN (30, 31) AND late > 0
