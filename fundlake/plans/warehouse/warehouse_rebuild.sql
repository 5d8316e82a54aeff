WITH listed AS (SELECT amfi_code, 1 AS known FROM build_dim_fund)
SELECT 'dim_fund' AS table_name, count(*) AS row_count, 0::BIGINT AS unknown_fund_rows,
       NULL::DOUBLE AS measure_total
FROM build_dim_fund
UNION ALL
SELECT 'dim_date', count(*), 0, NULL FROM build_dim_date
UNION ALL
SELECT 'fact_nav', count(*), count(*) - count(known), sum(nav)
FROM daily_prices LEFT JOIN listed USING (amfi_code)
UNION ALL
SELECT 'fact_transactions', count(*), count(*) - count(known), sum(amount)
FROM clean_transactions LEFT JOIN listed USING (amfi_code)
UNION ALL
SELECT 'fact_performance', count(*), count(*) - count(known), sum(expense_ratio)
FROM clean_performance LEFT JOIN listed USING (amfi_code)
UNION ALL
SELECT 'fact_aum', count(*), count(*) - count(known), sum(total_aum)
FROM build_fact_aum LEFT JOIN listed USING (amfi_code)
