-- The shape is taken from standardised returns, where the moments lose no precision.
SELECT amfi_code,
       count(*) AS observations,
       avg(daily_return) AS mean_return,
       median(daily_return) AS median_return,
       stddev_samp(daily_return) AS std_return,
       min(daily_return) AS min_return,
       max(daily_return) AS max_return,
       if(min_return < max_return, skewness(z), NULL) AS skewness,
       if(min_return < max_return, kurtosis(z), NULL) AS excess_kurtosis
FROM (
    SELECT *,
           (daily_return - avg(daily_return) OVER fund)
               / nullif(stddev_samp(daily_return) OVER fund, 0) AS z
    FROM daily_returns
    WINDOW fund AS (PARTITION BY amfi_code)
)
GROUP BY amfi_code
