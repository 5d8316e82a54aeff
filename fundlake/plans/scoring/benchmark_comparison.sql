WITH period AS (
    SELECT unnest(generate_series(max(date) - INTERVAL 3 YEAR, max(date), INTERVAL 1 DAY))::DATE
               AS date
    FROM daily_prices
),
grid AS (
    SELECT date, unnest(['NIFTY50', 'NIFTY100']) AS index_name
    FROM period SEMI JOIN clean_benchmarks USING (date)
),
points AS (
    SELECT amfi_code::VARCHAR AS series_id, date, fund_name AS series_name, nav AS value
    FROM top_scored_funds JOIN daily_prices USING (amfi_code) JOIN period USING (date)
    WHERE position <= 5
    UNION ALL
    SELECT index_name, date, index_name,
           coalesce(
               last(close_value IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY date),
               last(close_value IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY date DESC)
           ) AS value
    FROM grid LEFT JOIN clean_benchmarks USING (index_name, date)
    QUALIFY value IS NOT NULL
)
SELECT series_id, date, series_name,
       100 * value / nullif(first(value) OVER (PARTITION BY series_id ORDER BY date), 0)
           AS rebased_value
FROM points
QUALIFY count(*) OVER (PARTITION BY date) = (SELECT count(DISTINCT series_id) FROM points)
