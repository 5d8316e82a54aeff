WITH held AS (SELECT * FROM investor_positions WHERE units >= 1e-6),
totals AS (SELECT investor_id, sum(current_value) AS portfolio_value FROM held GROUP BY ALL),
stakes AS (
    SELECT amfi_code, stock_symbol, weight_pct, parse_date(portfolio_date) AS day
    FROM (SELECT DISTINCT * FROM portfolio_holdings)
    WHERE stock_symbol IS NOT NULL AND day IS NOT NULL AND isfinite(weight_pct) AND weight_pct > 0
    QUALIFY day = max(day) OVER (PARTITION BY amfi_code)
),
exposures AS (
    SELECT investor_id, stock_symbol, sum(current_value * weight_pct / 100) AS exposure,
           count(DISTINCT amfi_code) AS funds
    FROM held JOIN stakes USING (amfi_code)
    GROUP BY ALL
)
SELECT investor_id, portfolio_value,
       count(stock_symbol) AS stock_count,
       coalesce(sum(exposure), 0) AS stock_value,
       coalesce(sum(exposure) FILTER (funds > 1), 0) AS overlap_value,
       first(stock_symbol ORDER BY round(part, 10) DESC, stock_symbol) AS top_stock,
       first(part ORDER BY round(part, 10) DESC, stock_symbol) AS top_share
FROM (SELECT *, exposure / portfolio_value AS part FROM totals LEFT JOIN exposures USING (investor_id))
GROUP BY ALL
