SELECT amfi_code, date,
       CASE WHEN count(*) OVER recent = 90
                 AND min(daily_return) OVER recent < max(daily_return) OVER recent
            THEN avg(daily_return) OVER recent / stddev_samp(daily_return) OVER recent * sqrt(252)
       END AS sharpe_ratio
FROM daily_returns
WINDOW recent AS (PARTITION BY amfi_code ORDER BY date ROWS 89 PRECEDING)
