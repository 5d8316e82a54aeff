WITH newest AS (
    SELECT fetch_id
    FROM usable_payloads
    QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT scheme_code, position, date, nav, fetch_id, scheme_name
FROM flatten_nav_payloads JOIN newest USING (fetch_id)
