SELECT amfi_code, date, fund_name, category, nav, ma_30
FROM nav_moving_average JOIN build_dim_fund USING (amfi_code)
WHERE fund_name IN (
    SELECT fund_name FROM fund_filter_combinations ORDER BY category, fund_name LIMIT 5
)
