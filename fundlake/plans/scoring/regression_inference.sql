-- With t = sqrt(v) * tan(a), the t density is proportional to cos(a) ^ (v - 1). Its tail is
-- integrated by Simpson's rule.
WITH residuals AS (
    SELECT amfi_code, alpha, beta, r_squared, pairs - 2 AS v,
           sum(pow(fund_return - alpha / 252 - beta * benchmark_return, 2)) / (pairs - 2) AS noise,
           var_pop(benchmark_return) * pairs AS sxx,
           avg(benchmark_return * benchmark_return) AS mean_square
    FROM alpha_beta JOIN benchmark_aligned_returns USING (amfi_code)
    GROUP BY amfi_code, alpha, beta, r_squared, pairs
),
errors AS (SELECT *, if(r_squared IS NULL, 0 * beta, sqrt(noise / sxx)) AS stderr FROM residuals),
tests AS (
    SELECT amfi_code, v,
           unnest(['slope', 'intercept']) AS term,
           unnest([
               atan2(abs(beta), stderr * sqrt(v)),
               atan2(abs(alpha / 252), stderr * sqrt(mean_square * v))
           ]) AS angle
    FROM errors
    WHERE r_squared IS NOT NULL
),
tails AS (
    SELECT amfi_code, term,
           sum(if(i IN (0, 20000), 1, 2 + 2 * (i % 2)) * pow(abs(cos(angle + i * h)), v - 1))
               * h / 3 * 2 * exp(lgamma((v + 1) / 2) - lgamma(v / 2)) / sqrt(pi()) AS p
    FROM (SELECT *, (pi() / 2 - angle) / 20000 AS h, unnest(range(20001)) AS i FROM tests)
    GROUP BY amfi_code, term, v, h
)
SELECT amfi_code, alpha, beta, sign(beta) * sqrt(r_squared) AS r_value, stderr,
       max(if(p < 1e-6, 0, p)) FILTER (term = 'slope') AS slope_pval,
       max(if(p < 1e-6, 0, p)) FILTER (term = 'intercept') AS intercept_pval
FROM errors LEFT JOIN tails USING (amfi_code)
GROUP BY ALL
