SELECT amfi_code,
       sqrt(252) * stddev_samp(daily_return - benchmark_return) FILTER (index_name = 'NIFTY50')
           AS tracking_error_nifty50,
       sqrt(252) * stddev_samp(daily_return - benchmark_return) FILTER (index_name = 'NIFTY100')
           AS tracking_error_nifty100
FROM daily_returns LEFT JOIN benchmark_returns USING (date)
GROUP BY amfi_code
