WITH cells AS (
    SELECT date, unnest((SELECT list(DISTINCT amfi_code) FROM daily_returns)) AS amfi_code
    FROM (SELECT DISTINCT date FROM daily_returns)
)
SELECT date, count(daily_return) AS fund_count, list(daily_return ORDER BY amfi_code) AS returns
FROM cells LEFT JOIN daily_returns USING (date, amfi_code)
GROUP BY date
