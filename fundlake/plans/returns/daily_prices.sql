-- Each fund's latest price on every day from its first price to its last.
WITH calendar AS (
    SELECT amfi_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM clean_nav_prices
    GROUP BY amfi_code
)
SELECT calendar.amfi_code, calendar.date, nav, price.date AS price_date
FROM calendar
ASOF JOIN clean_nav_prices AS price
    ON price.amfi_code = calendar.amfi_code AND calendar.date >= price.date
