WITH sectors AS (
    SELECT amfi_code, parse_date(portfolio_date) AS day, coalesce(sector, 'Unknown') AS name,
           sum(weight_pct) AS weight
    FROM (SELECT DISTINCT * FROM portfolio_holdings)
    WHERE amfi_code IS NOT NULL AND day IS NOT NULL AND isfinite(weight_pct) AND weight_pct > 0
    GROUP BY ALL
)
SELECT amfi_code, day AS portfolio_date,
       count(*) AS sector_count,
       sum(part * part) AS sector_hhi,
       first(name ORDER BY round(part, 10) DESC, name) AS top_sector,
       first(part ORDER BY round(part, 10) DESC, name) AS top_share
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY amfi_code, day) AS part FROM sectors)
GROUP BY ALL
