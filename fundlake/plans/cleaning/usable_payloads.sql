-- Successful fetches whose body holds a non-empty array of objects, each fetch once.
SELECT *
FROM (
    SELECT DISTINCT fetch_id, scheme_code, scheme_name, fetched_at,
           json_extract(if(json_valid(body), body, NULL), '$.data[*]') AS days
    FROM nav_payloads
    WHERE status_code = 200
)
WHERE len(days) > 0 AND list_bool_and([json_type(day) = 'OBJECT' FOR day IN days])
