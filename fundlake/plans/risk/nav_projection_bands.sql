WITH models AS (
    SELECT amfi_code,
           arg_max(nav, date) AS last_nav,
           stddev_samp(ln(1 + daily_return)) AS sigma,
           avg(ln(1 + daily_return)) - sigma * sigma / 2 AS drift,
           unnest(range(1260))::INT AS step
    FROM daily_returns JOIN daily_prices USING (amfi_code, date)
    GROUP BY amfi_code
    HAVING count(*) >= 2
)
SELECT amfi_code, step,
       last_nav * exp(step * drift - 1.644853627 * sigma * sqrt(step)) AS p05,
       last_nav * exp(step * drift) AS p50,
       last_nav * exp(step * drift + 1.644853627 * sigma * sqrt(step)) AS p95
FROM models
