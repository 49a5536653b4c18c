-- Each person's most recently declared contact; ties by name, then phone.
SELECT risk_user_id, dt_recorded, contact_name, contact_phone FROM (
  SELECT risk_user_id, dt_recorded, contact_name, contact_phone,
         row_number() OVER (PARTITION BY risk_user_id ORDER BY dt_recorded DESC NULLS LAST,
                            contact_name NULLS LAST, contact_phone NULLS LAST) AS rn
  FROM phone_contacts WHERE source = 'declared') WHERE rn = 1
