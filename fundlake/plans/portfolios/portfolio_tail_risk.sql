WITH paths AS (
    SELECT *,
           quantile_cont(daily_return, 0.05) OVER (PARTITION BY universe_id) AS historical_var_95,
           product(1 + daily_return) OVER (PARTITION BY universe_id ORDER BY date) AS value
    FROM proposed_portfolio_returns
)
SELECT universe_id, historical_var_95,
       avg(daily_return) FILTER (daily_return <= historical_var_95 + 1e-17) AS cvar_95,
       arg_max(value, date) - 1 AS total_return,
       min(value / greatest(peak, 1)) - 1 AS max_drawdown
FROM (SELECT *, max(value) OVER (PARTITION BY universe_id ORDER BY date) AS peak FROM paths)
GROUP BY ALL
