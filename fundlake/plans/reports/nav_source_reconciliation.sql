WITH spans AS (
    SELECT amfi_code, fetch_id, min(date) AS first_date, max(date) AS last_date
    FROM fetched_prices
    GROUP BY ALL
),
days AS (
    SELECT amfi_code, date, fetched.nav AS new, filed.nav AS old
    FROM fetched_prices AS fetched FULL JOIN clean_nav_prices AS filed USING (amfi_code, date)
)
SELECT amfi_code, fetch_id,
       count(*) FILTER (new = old) AS matched_days,
       count(*) FILTER (new <> old) AS restated_days,
       count(*) FILTER (old IS NULL) AS fetch_only_days,
       count(*) FILTER (new IS NULL) AS file_only_days,
       count(*) FILTER (date < first_date OR date > last_date) AS lost_days,
       max(abs(new - old) / old) FILTER (new <> old) AS largest_change
FROM days JOIN spans USING (amfi_code)
GROUP BY ALL
