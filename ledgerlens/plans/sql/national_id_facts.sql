-- Birth date, age at 2019-08-14 and sex read from every account's national ID text.
WITH b AS (
  SELECT id_user, identi_card,
         CAST(try_strptime(concat_ws('-', substr(identi_card, 7, 4), substr(identi_card, 11, 2),
                                     substr(identi_card, 13, 2)), '%Y-%m-%d') AS DATE) AS birth_date
  FROM user_details)
SELECT id_user, identi_card, birth_date,
       CAST(floor(date_diff('day', birth_date, DATE '2019-08-14') / 365) AS BIGINT) AS age,
       CASE WHEN substr(identi_card, 17, 1) IN ('1','3','5','7','9') THEN 'M' ELSE 'F' END AS gender
FROM b
