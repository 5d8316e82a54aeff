SELECT amfi_code,
       coalesce(fund_name, 'Unknown') AS fund_name,
       100 * avg(daily_return) AS avg_daily_return,
       100 * stddev_samp(daily_return) AS stddev_daily_return,
       100 * min(daily_return) AS min_daily_return,
       100 * max(daily_return) AS max_daily_return,
       count(*) FILTER (daily_return < 0) AS down_days,
       count(*) AS observations
FROM daily_returns LEFT JOIN build_dim_fund USING (amfi_code)
WHERE date >= (SELECT max(date) - 7 FROM daily_prices)
GROUP BY ALL
