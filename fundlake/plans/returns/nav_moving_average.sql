SELECT amfi_code, date, nav,
       avg(nav) OVER (PARTITION BY amfi_code ORDER BY date ROWS 29 PRECEDING) AS ma_30
FROM daily_prices
