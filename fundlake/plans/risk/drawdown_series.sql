WITH peaks AS (
    SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS running_max FROM daily_prices
)
SELECT amfi_code, date, nav, running_max,
       nav / running_max - 1 AS drawdown,
       max(date) FILTER (nav = running_max) OVER (PARTITION BY amfi_code ORDER BY date) AS peak_date
FROM peaks
