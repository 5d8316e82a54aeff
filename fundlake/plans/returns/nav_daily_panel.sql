SELECT amfi_code, date, nav, fund_name, fund_house, category, risk_level
FROM daily_prices LEFT JOIN build_dim_fund USING (amfi_code)
