SELECT amfi_code, pairs, (mean_r - beta * mean_b) * 252 AS alpha, beta, r_squared
FROM (
    SELECT amfi_code, count(*) AS pairs, avg(r) AS mean_r, avg(b) AS mean_b,
           CASE WHEN min(b) = max(b) THEN NULL WHEN min(r) = max(r) THEN 0 ELSE regr_slope(r, b) END
               AS beta,
           if(min(b) < max(b) AND min(r) < max(r), pow(corr(r, b), 2), NULL) AS r_squared
    FROM (SELECT amfi_code, fund_return AS r, benchmark_return AS b FROM benchmark_aligned_returns)
    GROUP BY amfi_code
)
WHERE pairs >= 3
