SELECT amfi_code, date, fund_name, category, nav
FROM nav_daily_panel
WHERE category IN ('Equity', 'Debt') AND risk_level IN ('Low', 'Moderate', 'High')
