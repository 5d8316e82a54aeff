SELECT every.scheme_code,
       count(*) AS fetches,
       count(good.fetch_id) AS usable,
       count(*) FILTER (200 IS DISTINCT FROM status_code) AS failed_requests,
       fetches - usable - failed_requests AS bad_bodies,
       first(good.fetch_id ORDER BY good.fetched_at DESC NULLS LAST, good.fetch_id DESC)
           AS current_fetch_id
FROM (SELECT DISTINCT fetch_id, scheme_code, status_code FROM nav_payloads) AS every
LEFT JOIN usable_payloads AS good ON good.fetch_id = every.fetch_id
GROUP BY every.scheme_code
