-- Frozen share of the device value for every order row, exact on cents and rounded half up.
SELECT trade_no, freeze_cash, cash,
       CASE WHEN cash IS NULL OR cash = 0 OR freeze_cash IS NULL THEN NULL
            ELSE sign(freeze_cash) * sign(cash) *
                 ((20000 * abs(CAST(freeze_cash * 100 AS HUGEINT)) + abs(CAST(cash * 100 AS HUGEINT)))
                  // (2 * abs(CAST(cash * 100 AS HUGEINT)))) / 10000.0 END AS freeze_rate
FROM rental_orders
