WITH grid AS (
    SELECT date, unnest((SELECT list(DISTINCT index_name) FROM clean_benchmarks)) AS index_name
    FROM (SELECT DISTINCT date FROM clean_benchmarks)
),
carried AS (
    SELECT index_name, date,
           last(close_value IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY date) AS level
    FROM grid LEFT JOIN clean_benchmarks USING (index_name, date)
)
SELECT index_name, date,
       level / nullif(lag(level) OVER (PARTITION BY index_name ORDER BY date), 0) - 1
           AS benchmark_return
FROM carried
QUALIFY benchmark_return IS NOT NULL
