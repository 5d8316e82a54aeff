SELECT fetch_id, position::INT AS position, scheme_code, scheme_name,
       day ->> 'date' AS date, day ->> 'nav' AS nav
FROM (
    SELECT * EXCLUDE (days), unnest(days) AS day, generate_subscripts(days, 1) AS position
    FROM usable_payloads
)
