WITH outcomes AS (
    SELECT 'nav_history' AS dataset,
           CASE WHEN amfi_code IS NULL THEN 'missing_code'
                WHEN parse_date(date) IS NULL THEN 'bad_date'
                WHEN parse_number(nav) IS NULL THEN 'bad_number'
                WHEN parse_number(nav) <= 0 THEN 'out_of_range'
                WHEN line_no NOT IN (SELECT min(line_no) FROM valid_prices GROUP BY amfi_code, date)
                    THEN 'duplicate'
                ELSE 'kept'
           END AS outcome
    FROM nav_history
    UNION ALL
    SELECT 'investor_transactions',
           CASE WHEN amfi_code IS NULL THEN 'missing_code'
                WHEN parse_date(transaction_date) IS NULL THEN 'bad_date'
                WHEN parse_number(amount_inr) IS NULL THEN 'bad_number'
                WHEN parse_number(amount_inr) <= 0 THEN 'out_of_range'
                ELSE 'kept'
           END
    FROM investor_transactions
    UNION ALL
    SELECT 'scheme_performance',
           CASE WHEN amfi_code IS NULL THEN 'missing_code'
                WHEN parse_number(expense_ratio_pct) IS NULL THEN 'bad_number'
                WHEN parse_number(expense_ratio_pct) NOT BETWEEN 0.1 AND 2.5 THEN 'out_of_range'
                ELSE 'kept'
           END
    FROM scheme_performance
)
SELECT dataset, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
