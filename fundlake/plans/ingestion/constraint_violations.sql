WITH listed AS (SELECT amfi_code FROM fund_master)
SELECT 'fund_master' AS dataset,
       unnest(['code_not_null', 'code_unique', 'name_not_null']) AS rule,
       unnest([
           count(*) - count(amfi_code),
           count(amfi_code) - count(DISTINCT amfi_code),
           count(*) - count(scheme_name)
       ]) AS violations
FROM fund_master
UNION ALL
SELECT 'nav_history', unnest(['date_not_null', 'nav_not_null']),
       unnest([count(*) - count(parse_date(date)), count(*) - count(parse_number(nav))])
FROM nav_history
UNION ALL
SELECT 'investor_transactions', 'type_allowed', count(*)
FROM investor_transactions
WHERE transaction_type NOT IN ('SIP', 'Lumpsum', 'Redemption')
UNION ALL
SELECT 'nav_history', 'fund_exists', count(amfi_code)
FROM nav_history ANTI JOIN listed USING (amfi_code)
UNION ALL
SELECT 'investor_transactions', 'fund_exists', count(amfi_code)
FROM investor_transactions ANTI JOIN listed USING (amfi_code)
UNION ALL
SELECT 'scheme_performance', 'fund_exists', count(amfi_code)
FROM scheme_performance ANTI JOIN listed USING (amfi_code)
