-- Collection work list at 2019-08-14: unpaid overdue orders ranked by worst overdue days, then order number.
WITH o AS (SELECT DISTINCT ON (trade_no) * FROM rental_orders WHERE trade_no IS NOT NULL),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_updated DESC) AS rn FROM pay_plan WHERE id IS NOT NULL)
  WHERE rn = 1 AND is_delete <> 1),
od AS (SELECT main_trade_no AS trade_no, count(*) AS n_overdue, max(overdue_days) AS max_overdue_days
       FROM cur WHERE is_finished = 0 AND overdue_days > 0 GROUP BY 1),
q AS (SELECT od.trade_no, od.n_overdue, od.max_overdue_days,
             (SELECT min(regphone) FROM user_details u WHERE u.id_user = o.user_id) AS regphone,
             (SELECT max(note_time) FROM order_notes n WHERE n.trade_no = od.trade_no AND n.kind = 'call') AS last_call_time
      FROM od JOIN o ON o.trade_no = od.trade_no)
SELECT *, CAST(row_number() OVER (ORDER BY max_overdue_days DESC, trade_no) AS INTEGER) AS priority FROM q
