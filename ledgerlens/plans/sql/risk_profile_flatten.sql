-- Every stored risk profile as 55 text fields: strings as is, numbers and booleans as JSON text,
-- arrays and objects as compact JSON; NULL for missing keys, JSON null and non-strict documents.
-- A group stored as a JSON string is parsed again.
WITH docs AS (
  SELECT uid, dt_created, content,
         CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{[\s\S]*\}\s*$')
                   AND json_type(CAST(content AS JSON)) = 'OBJECT'
              THEN CAST(content AS JSON) END AS doc
  FROM risk_profiles),
groups AS (
  SELECT uid, dt_created, content, doc,
  CASE WHEN json_type(json_extract(doc, '$."user_basic"')) = 'VARCHAR' THEN (CASE WHEN json_valid(json_extract(doc, '$."user_basic"') ->> '$') AND json_type(CAST(json_extract(doc, '$."user_basic"') ->> '$' AS JSON)) = 'OBJECT' THEN CAST(json_extract(doc, '$."user_basic"') ->> '$' AS JSON) END) WHEN json_type(json_extract(doc, '$."user_basic"')) = 'OBJECT' THEN json_extract(doc, '$."user_basic"') END AS g_user_basic,
  CASE WHEN json_type(json_extract(doc, '$."risk_social_network"')) = 'VARCHAR' THEN (CASE WHEN json_valid(json_extract(doc, '$."risk_social_network"') ->> '$') AND json_type(CAST(json_extract(doc, '$."risk_social_network"') ->> '$' AS JSON)) = 'OBJECT' THEN CAST(json_extract(doc, '$."risk_social_network"') ->> '$' AS JSON) END) WHEN json_type(json_extract(doc, '$."risk_social_network"')) = 'OBJECT' THEN json_extract(doc, '$."risk_social_network"') END AS g_risk_social_network,
  CASE WHEN json_type(json_extract(doc, '$."risk_blacklist"')) = 'VARCHAR' THEN (CASE WHEN json_valid(json_extract(doc, '$."risk_blacklist"') ->> '$') AND json_type(CAST(json_extract(doc, '$."risk_blacklist"') ->> '$' AS JSON)) = 'OBJECT' THEN CAST(json_extract(doc, '$."risk_blacklist"') ->> '$' AS JSON) END) WHEN json_type(json_extract(doc, '$."risk_blacklist"')) = 'OBJECT' THEN json_extract(doc, '$."risk_blacklist"') END AS g_risk_blacklist,
  CASE WHEN json_type(json_extract(doc, '$."history_org"')) = 'VARCHAR' THEN (CASE WHEN json_valid(json_extract(doc, '$."history_org"') ->> '$') AND json_type(CAST(json_extract(doc, '$."history_org"') ->> '$' AS JSON)) = 'OBJECT' THEN CAST(json_extract(doc, '$."history_org"') ->> '$' AS JSON) END) WHEN json_type(json_extract(doc, '$."history_org"')) = 'OBJECT' THEN json_extract(doc, '$."history_org"') END AS g_history_org,
  CASE WHEN json_type(json_extract(doc, '$."history_search"')) = 'VARCHAR' THEN (CASE WHEN json_valid(json_extract(doc, '$."history_search"') ->> '$') AND json_type(CAST(json_extract(doc, '$."history_search"') ->> '$' AS JSON)) = 'OBJECT' THEN CAST(json_extract(doc, '$."history_search"') ->> '$' AS JSON) END) WHEN json_type(json_extract(doc, '$."history_search"')) = 'OBJECT' THEN json_extract(doc, '$."history_search"') END AS g_history_search
  FROM docs)
SELECT uid, dt_created,
  CASE json_type(json_extract(doc, '$."user_name"')) WHEN 'VARCHAR' THEN json_extract(doc, '$."user_name"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(doc, '$."user_name"') AS VARCHAR) END AS user_name,
  CASE json_type(json_extract(doc, '$."user_phone"')) WHEN 'VARCHAR' THEN json_extract(doc, '$."user_phone"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(doc, '$."user_phone"') AS VARCHAR) END AS user_phone,
  CASE json_type(json_extract(doc, '$."user_idcard"')) WHEN 'VARCHAR' THEN json_extract(doc, '$."user_idcard"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(doc, '$."user_idcard"') AS VARCHAR) END AS user_idcard,
  CASE json_type(json_extract(doc, '$."binding_idcards"')) WHEN 'VARCHAR' THEN json_extract(doc, '$."binding_idcards"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(doc, '$."binding_idcards"') AS VARCHAR) END AS binding_idcards,
  CASE json_type(json_extract(doc, '$."binding_phones"')) WHEN 'VARCHAR' THEN json_extract(doc, '$."binding_phones"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(doc, '$."binding_phones"') AS VARCHAR) END AS binding_phones,
  CASE json_type(json_extract(g_user_basic, '$."age"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."age"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."age"') AS VARCHAR) END AS age,
  CASE json_type(json_extract(g_user_basic, '$."gender"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."gender"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."gender"') AS VARCHAR) END AS gender,
  CASE json_type(json_extract(g_user_basic, '$."birthday"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."birthday"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."birthday"') AS VARCHAR) END AS birthday,
  CASE json_type(json_extract(g_user_basic, '$."idcard_validate"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."idcard_validate"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."idcard_validate"') AS VARCHAR) END AS idcard_validate,
  CASE json_type(json_extract(g_user_basic, '$."idcard_province"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."idcard_province"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."idcard_province"') AS VARCHAR) END AS idcard_province,
  CASE json_type(json_extract(g_user_basic, '$."idcard_city"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."idcard_city"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."idcard_city"') AS VARCHAR) END AS idcard_city,
  CASE json_type(json_extract(g_user_basic, '$."idcard_region"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."idcard_region"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."idcard_region"') AS VARCHAR) END AS idcard_region,
  CASE json_type(json_extract(g_user_basic, '$."record_idcard_days"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."record_idcard_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."record_idcard_days"') AS VARCHAR) END AS record_idcard_days,
  CASE json_type(json_extract(g_user_basic, '$."last_appear_idcard"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."last_appear_idcard"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."last_appear_idcard"') AS VARCHAR) END AS last_appear_idcard,
  CASE json_type(json_extract(g_user_basic, '$."used_idcards_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."used_idcards_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."used_idcards_cnt"') AS VARCHAR) END AS used_idcards_cnt,
  CASE json_type(json_extract(g_user_basic, '$."phone_operator"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."phone_operator"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."phone_operator"') AS VARCHAR) END AS phone_operator,
  CASE json_type(json_extract(g_user_basic, '$."phone_province"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."phone_province"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."phone_province"') AS VARCHAR) END AS phone_province,
  CASE json_type(json_extract(g_user_basic, '$."phone_city"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."phone_city"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."phone_city"') AS VARCHAR) END AS phone_city,
  CASE json_type(json_extract(g_user_basic, '$."record_phone_days"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."record_phone_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."record_phone_days"') AS VARCHAR) END AS record_phone_days,
  CASE json_type(json_extract(g_user_basic, '$."last_appear_phone"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."last_appear_phone"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."last_appear_phone"') AS VARCHAR) END AS last_appear_phone,
  CASE json_type(json_extract(g_user_basic, '$."used_phones_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_user_basic, '$."used_phones_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_user_basic, '$."used_phones_cnt"') AS VARCHAR) END AS used_phones_cnt,
  CASE json_type(json_extract(g_risk_social_network, '$."sn_score"')) WHEN 'VARCHAR' THEN json_extract(g_risk_social_network, '$."sn_score"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_social_network, '$."sn_score"') AS VARCHAR) END AS sn_score,
  CASE json_type(json_extract(g_risk_social_network, '$."sn_order1_contacts_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_risk_social_network, '$."sn_order1_contacts_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_social_network, '$."sn_order1_contacts_cnt"') AS VARCHAR) END AS sn_order1_contacts_cnt,
  CASE json_type(json_extract(g_risk_social_network, '$."sn_order1_blacklist_contacts_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_risk_social_network, '$."sn_order1_blacklist_contacts_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_social_network, '$."sn_order1_blacklist_contacts_cnt"') AS VARCHAR) END AS sn_order1_blacklist_contacts_cnt,
  CASE json_type(json_extract(g_risk_social_network, '$."sn_order2_blacklist_routers_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_risk_social_network, '$."sn_order2_blacklist_routers_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_social_network, '$."sn_order2_blacklist_routers_cnt"') AS VARCHAR) END AS sn_order2_blacklist_routers_cnt,
  CASE json_type(json_extract(g_risk_social_network, '$."sn_order2_blacklist_contacts_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_risk_social_network, '$."sn_order2_blacklist_contacts_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_social_network, '$."sn_order2_blacklist_contacts_cnt"') AS VARCHAR) END AS sn_order2_blacklist_contacts_cnt,
  CASE json_type(json_extract(g_risk_social_network, '$."sn_order2_blacklist_routers_pct"')) WHEN 'VARCHAR' THEN json_extract(g_risk_social_network, '$."sn_order2_blacklist_routers_pct"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_social_network, '$."sn_order2_blacklist_routers_pct"') AS VARCHAR) END AS sn_order2_blacklist_routers_pct,
  CASE json_type(json_extract(g_risk_blacklist, '$."idcard_in_blacklist"')) WHEN 'VARCHAR' THEN json_extract(g_risk_blacklist, '$."idcard_in_blacklist"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_blacklist, '$."idcard_in_blacklist"') AS VARCHAR) END AS idcard_in_blacklist,
  CASE json_type(json_extract(g_risk_blacklist, '$."phone_in_blacklist"')) WHEN 'VARCHAR' THEN json_extract(g_risk_blacklist, '$."phone_in_blacklist"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_blacklist, '$."phone_in_blacklist"') AS VARCHAR) END AS phone_in_blacklist,
  CASE json_type(json_extract(g_risk_blacklist, '$."in_p2p_blacklist"')) WHEN 'VARCHAR' THEN json_extract(g_risk_blacklist, '$."in_p2p_blacklist"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_blacklist, '$."in_p2p_blacklist"') AS VARCHAR) END AS in_p2p_blacklist,
  CASE json_type(json_extract(g_risk_blacklist, '$."in_court_blacklist"')) WHEN 'VARCHAR' THEN json_extract(g_risk_blacklist, '$."in_court_blacklist"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_blacklist, '$."in_court_blacklist"') AS VARCHAR) END AS in_court_blacklist,
  CASE json_type(json_extract(g_risk_blacklist, '$."in_bank_blacklist"')) WHEN 'VARCHAR' THEN json_extract(g_risk_blacklist, '$."in_bank_blacklist"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_blacklist, '$."in_bank_blacklist"') AS VARCHAR) END AS in_bank_blacklist,
  CASE json_type(json_extract(g_risk_blacklist, '$."last_appear_idcard_in_blacklist"')) WHEN 'VARCHAR' THEN json_extract(g_risk_blacklist, '$."last_appear_idcard_in_blacklist"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_blacklist, '$."last_appear_idcard_in_blacklist"') AS VARCHAR) END AS last_appear_idcard_in_blacklist,
  CASE json_type(json_extract(g_risk_blacklist, '$."last_appear_phone_in_blacklist"')) WHEN 'VARCHAR' THEN json_extract(g_risk_blacklist, '$."last_appear_phone_in_blacklist"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_risk_blacklist, '$."last_appear_phone_in_blacklist"') AS VARCHAR) END AS last_appear_phone_in_blacklist,
  CASE json_type(json_extract(g_history_org, '$."online_cash_loan_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_history_org, '$."online_cash_loan_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_org, '$."online_cash_loan_cnt"') AS VARCHAR) END AS online_cash_loan_cnt,
  CASE json_type(json_extract(g_history_org, '$."offline_cash_loan_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_history_org, '$."offline_cash_loan_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_org, '$."offline_cash_loan_cnt"') AS VARCHAR) END AS offline_cash_loan_cnt,
  CASE json_type(json_extract(g_history_org, '$."online_installment_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_history_org, '$."online_installment_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_org, '$."online_installment_cnt"') AS VARCHAR) END AS online_installment_cnt,
  CASE json_type(json_extract(g_history_org, '$."offline_installment_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_history_org, '$."offline_installment_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_org, '$."offline_installment_cnt"') AS VARCHAR) END AS offline_installment_cnt,
  CASE json_type(json_extract(g_history_org, '$."payday_loan_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_history_org, '$."payday_loan_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_org, '$."payday_loan_cnt"') AS VARCHAR) END AS payday_loan_cnt,
  CASE json_type(json_extract(g_history_org, '$."credit_card_repayment_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_history_org, '$."credit_card_repayment_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_org, '$."credit_card_repayment_cnt"') AS VARCHAR) END AS credit_card_repayment_cnt,
  CASE json_type(json_extract(g_history_org, '$."others_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_history_org, '$."others_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_org, '$."others_cnt"') AS VARCHAR) END AS others_cnt,
  CASE json_type(json_extract(g_history_search, '$."search_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."search_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."search_cnt"') AS VARCHAR) END AS search_cnt,
  CASE json_type(json_extract(g_history_search, '$."search_cnt_recent_7_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."search_cnt_recent_7_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."search_cnt_recent_7_days"') AS VARCHAR) END AS search_cnt_recent_7_days,
  CASE json_type(json_extract(g_history_search, '$."search_cnt_recent_14_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."search_cnt_recent_14_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."search_cnt_recent_14_days"') AS VARCHAR) END AS search_cnt_recent_14_days,
  CASE json_type(json_extract(g_history_search, '$."search_cnt_recent_30_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."search_cnt_recent_30_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."search_cnt_recent_30_days"') AS VARCHAR) END AS search_cnt_recent_30_days,
  CASE json_type(json_extract(g_history_search, '$."search_cnt_recent_60_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."search_cnt_recent_60_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."search_cnt_recent_60_days"') AS VARCHAR) END AS search_cnt_recent_60_days,
  CASE json_type(json_extract(g_history_search, '$."search_cnt_recent_90_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."search_cnt_recent_90_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."search_cnt_recent_90_days"') AS VARCHAR) END AS search_cnt_recent_90_days,
  CASE json_type(json_extract(g_history_search, '$."search_cnt_recent_180_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."search_cnt_recent_180_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."search_cnt_recent_180_days"') AS VARCHAR) END AS search_cnt_recent_180_days,
  CASE json_type(json_extract(g_history_search, '$."org_cnt"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."org_cnt"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."org_cnt"') AS VARCHAR) END AS org_cnt,
  CASE json_type(json_extract(g_history_search, '$."org_cnt_recent_7_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."org_cnt_recent_7_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."org_cnt_recent_7_days"') AS VARCHAR) END AS org_cnt_recent_7_days,
  CASE json_type(json_extract(g_history_search, '$."org_cnt_recent_14_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."org_cnt_recent_14_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."org_cnt_recent_14_days"') AS VARCHAR) END AS org_cnt_recent_14_days,
  CASE json_type(json_extract(g_history_search, '$."org_cnt_recent_30_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."org_cnt_recent_30_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."org_cnt_recent_30_days"') AS VARCHAR) END AS org_cnt_recent_30_days,
  CASE json_type(json_extract(g_history_search, '$."org_cnt_recent_60_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."org_cnt_recent_60_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."org_cnt_recent_60_days"') AS VARCHAR) END AS org_cnt_recent_60_days,
  CASE json_type(json_extract(g_history_search, '$."org_cnt_recent_90_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."org_cnt_recent_90_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."org_cnt_recent_90_days"') AS VARCHAR) END AS org_cnt_recent_90_days,
  CASE json_type(json_extract(g_history_search, '$."org_cnt_recent_180_days"')) WHEN 'VARCHAR' THEN json_extract(g_history_search, '$."org_cnt_recent_180_days"') ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(g_history_search, '$."org_cnt_recent_180_days"') AS VARCHAR) END AS org_cnt_recent_180_days
FROM groups
