-- Orders and summed device value per (trimmed) phone model and month.
WITH o AS (SELECT DISTINCT ON (trade_no) * FROM rental_orders WHERE trade_no IS NOT NULL)
SELECT strftime(o.dt_created, '%Y-%m') AS order_month,
       nullif(regexp_replace(s.phone_type, '^\s+|\s+$', '', 'g'), '') AS phone_type,
       count(*) AS n_orders, coalesce(sum(o.cash), 0) AS total_cash
FROM o LEFT JOIN skus s ON o.id_sku = s.sku_id GROUP BY ALL
