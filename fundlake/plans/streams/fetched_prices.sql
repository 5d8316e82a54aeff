WITH elements AS (
    SELECT scheme_code AS amfi_code, fetch_id, position, parse_number(nav) AS price,
           array_to_string(list_reverse(string_split(strip(date), '-')), '-') AS year_first
    FROM nav_refresh_stream
)
SELECT amfi_code, fetch_id, parse_date(year_first) AS date, arg_min(price, position) AS nav
FROM elements
WHERE date IS NOT NULL AND price > 0
GROUP BY ALL
