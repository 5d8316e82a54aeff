SELECT amfi_code, count(*) AS price_count, max(date) AS last_date, arg_max(nav, date) AS last_nav,
       max(nav) AS peak_nav, last_nav / peak_nav - 1 AS current_drawdown,
       min(nav / peak) - 1 AS max_drawdown
FROM (SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS peak FROM clean_nav_prices)
GROUP BY amfi_code
