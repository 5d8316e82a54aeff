SELECT amfi_code, strftime(date, '%Y-%m') AS month, fund_name, avg(nav) AS avg_nav
FROM daily_prices JOIN build_dim_fund USING (amfi_code)
GROUP BY ALL
