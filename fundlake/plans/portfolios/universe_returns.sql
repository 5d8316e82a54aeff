WITH priced AS (
    SELECT *
    FROM (SELECT DISTINCT universe_id, amfi_code FROM fund_universes)
    JOIN clean_nav_prices USING (amfi_code)
),
starters AS (
    SELECT universe_id, amfi_code
    FROM priced
    QUALIFY date = min(date) OVER (PARTITION BY universe_id)
),
kept AS (SELECT * FROM starters QUALIFY count(*) OVER (PARTITION BY universe_id) >= 2),
carried AS (
    SELECT universe_id, amfi_code, date,
           last(nav IGNORE NULLS) OVER (PARTITION BY universe_id, amfi_code ORDER BY date) AS price
    FROM kept
    JOIN (SELECT DISTINCT universe_id, date FROM priced) USING (universe_id)
    LEFT JOIN clean_nav_prices USING (amfi_code, date)
)
SELECT universe_id, amfi_code, date,
       price / lag(price) OVER (PARTITION BY universe_id, amfi_code ORDER BY date) - 1
           AS daily_return
FROM carried
QUALIFY daily_return IS NOT NULL
