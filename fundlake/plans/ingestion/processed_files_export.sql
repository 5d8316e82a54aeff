SELECT 'nav_history_clean' AS output_name, (SELECT count(*) FROM nav_history) AS rows_in,
       count(*) AS rows_out, count(DISTINCT amfi_code) AS fund_count, sum(nav) AS measure_total
FROM daily_prices
UNION ALL
SELECT 'investor_transactions_clean', (SELECT count(*) FROM investor_transactions),
       count(*), count(DISTINCT amfi_code), sum(amount)
FROM clean_transactions
UNION ALL
SELECT 'scheme_performance_clean', (SELECT count(*) FROM scheme_performance),
       count(*), count(DISTINCT amfi_code), sum(expense_ratio)
FROM clean_performance
