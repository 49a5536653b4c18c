-- Every person's phone-book entries numbered by update time, then name, then phone.
SELECT risk_user_id,
       CAST(row_number() OVER (PARTITION BY risk_user_id ORDER BY dt_recorded NULLS LAST, contact_name NULLS LAST,
            contact_phone NULLS LAST) AS INTEGER) AS id,
       contact_name, contact_phone, dt_recorded
FROM phone_contacts WHERE source = 'book'
