-- Each fund's fetched prices, or else those of the file, with the number of days that each lasts.
SELECT *, coalesce(lead(date) OVER (PARTITION BY amfi_code ORDER BY date) - date, 1) AS days
FROM (
    SELECT amfi_code, date, nav, 'fetch' AS source FROM fetched_prices
    UNION ALL
    SELECT *, 'file' FROM clean_nav_prices ANTI JOIN fetched_prices USING (amfi_code)
)
