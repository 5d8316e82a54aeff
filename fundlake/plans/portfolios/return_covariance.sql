SELECT universe_id, a.amfi_code AS amfi_code_a, b.amfi_code AS amfi_code_b,
       count(*) AS observations, avg(a.daily_return) AS mean_a, avg(b.daily_return) AS mean_b,
       covar_samp(a.daily_return, b.daily_return) AS covariance
FROM universe_returns AS a JOIN universe_returns AS b USING (universe_id, date)
WHERE a.amfi_code <= b.amfi_code
GROUP BY ALL
