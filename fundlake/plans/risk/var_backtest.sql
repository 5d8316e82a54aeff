WITH limits AS (
    SELECT amfi_code, year(date)::INT + 1 AS year, quantile_cont(daily_return, 0.05) AS prior_var_95
    FROM daily_returns
    GROUP BY ALL
)
SELECT amfi_code, year, prior_var_95,
       count(*) AS observations,
       count(*) FILTER (daily_return < prior_var_95) AS breaches,
       breaches / observations AS breach_rate
FROM limits JOIN (SELECT *, year(date)::INT AS year FROM daily_returns) USING (amfi_code, year)
GROUP BY amfi_code, year, prior_var_95
