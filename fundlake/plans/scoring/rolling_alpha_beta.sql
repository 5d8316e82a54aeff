WITH paired AS (
    SELECT amfi_code, date_trunc('month', date) AS start, fund_return AS r, benchmark_return AS b
    FROM benchmark_aligned_returns
),
fits AS (
    SELECT paired.amfi_code, strftime(months.start, '%Y-%m') AS month, count(*) AS pairs,
           avg(r) AS mean_r, avg(b) AS mean_b,
           CASE WHEN min(b) = max(b) THEN NULL WHEN min(r) = max(r) THEN 0 ELSE regr_slope(r, b) END
               AS beta
    FROM (SELECT DISTINCT amfi_code, start FROM paired) AS months
    JOIN paired ON paired.amfi_code = months.amfi_code
        AND paired.start BETWEEN months.start - INTERVAL 11 MONTH AND months.start
    GROUP BY ALL
)
SELECT amfi_code, month, pairs, (mean_r - beta * mean_b) * 252 AS alpha, beta
FROM fits
WHERE pairs >= 3
