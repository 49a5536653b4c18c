-- Distinct valid order rows: 20-digit order number and no negative amount.
SELECT DISTINCT * FROM rental_orders
WHERE trade_no IS NOT NULL AND regexp_full_match(trade_no, '[0-9]{20}')
  AND NOT coalesce(freeze_cash < 0, false) AND NOT coalesce(cash < 0, false)
  AND NOT coalesce(pre_installments_total < 0, false)
