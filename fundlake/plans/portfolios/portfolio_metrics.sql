WITH sizes AS (
    SELECT universe_id, count(DISTINCT date) AS dates FROM universe_returns GROUP BY ALL
),
figures AS (
    SELECT universe_id, avg(daily_return) * 252 AS portfolio_return,
           stddev_samp(daily_return) * sqrt(252) AS deviation
    FROM proposed_portfolio_returns
    GROUP BY ALL
)
SELECT universe_id,
       CASE WHEN coalesce(dates, 0) < 2 THEN 'insufficient_data'
            WHEN portfolio_return IS NULL THEN 'no_weights'
            ELSE 'ok'
       END AS status,
       portfolio_return,
       if(deviation < 1e-8, 0, deviation) AS volatility,
       if(volatility = 0, 0, (portfolio_return - 0.065) / volatility) AS sharpe_ratio
FROM (SELECT DISTINCT universe_id FROM fund_universes)
LEFT JOIN sizes USING (universe_id)
LEFT JOIN figures USING (universe_id)
