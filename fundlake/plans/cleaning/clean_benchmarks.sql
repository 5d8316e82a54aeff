SELECT index_name, date, avg(close_value) AS close_value
FROM (
    SELECT replace(upper(index_name), ' ', '') AS index_name,
           parse_date(date) AS date,
           parse_number(close_value) AS close_value
    FROM benchmark_indices
)
WHERE index_name IS NOT NULL AND date IS NOT NULL AND close_value IS NOT NULL
GROUP BY ALL
