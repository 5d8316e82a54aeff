WITH limits AS (
    SELECT amfi_code, quantile_cont(daily_return, 0.05) AS historical_var_95
    FROM daily_returns
    GROUP BY ALL
)
SELECT amfi_code, fund_name, historical_var_95, avg(daily_return) AS cvar_95
FROM daily_returns JOIN limits USING (amfi_code) JOIN build_dim_fund USING (amfi_code)
WHERE daily_return <= historical_var_95 + 1e-17
GROUP BY ALL
