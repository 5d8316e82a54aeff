SELECT date,
       avg(daily_return) FILTER (category = 'Equity') AS equity,
       avg(daily_return) FILTER (category = 'Debt') AS debt,
       avg(daily_return) FILTER (category = 'Hybrid') AS hybrid
FROM daily_returns JOIN build_dim_fund USING (amfi_code)
WHERE category IN ('Equity', 'Debt', 'Hybrid')
GROUP BY date
