SELECT amfi_code, date,
       nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return
FROM daily_prices
QUALIFY daily_return IS NOT NULL
