SELECT amfi_code, fund_name, stddev_pop(nav) AS nav_volatility
FROM daily_prices JOIN build_dim_fund USING (amfi_code)
GROUP BY amfi_code, fund_name
HAVING count(*) > 30
ORDER BY round(nav_volatility, 6) DESC, amfi_code
LIMIT 3
