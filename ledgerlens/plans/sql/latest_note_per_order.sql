-- Each order's latest distinct note (time desc, then kind, text, staff ascending) and its distinct note count.
WITH n AS (SELECT DISTINCT * FROM order_notes),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_no ORDER BY note_time DESC NULLS LAST, kind NULLS LAST,
                                   note_text NULLS LAST, staff_name NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY trade_no) AS n_notes FROM n)
SELECT trade_no, kind, staff_name, note_time, note_text, n_notes FROM r WHERE rn = 1
