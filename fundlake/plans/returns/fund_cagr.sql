WITH ends AS (
    SELECT amfi_code, max(date) AS last_date, arg_max(nav, date) AS last_nav
    FROM daily_prices
    GROUP BY ALL
),
starts AS (
    SELECT amfi_code, last_nav,
           arg_min(nav, date) FILTER (date >= last_date - INTERVAL 1 YEAR) AS nav_1y,
           arg_min(nav, date) FILTER (date >= last_date - INTERVAL 3 YEAR) AS nav_3y,
           arg_min(nav, date) FILTER (date >= last_date - INTERVAL 5 YEAR) AS nav_5y
    FROM daily_prices JOIN ends USING (amfi_code)
    GROUP BY ALL
)
SELECT amfi_code,
       last_nav / nav_1y - 1 AS cagr_1y,
       pow(last_nav / nav_3y, 1 / 3) - 1 AS cagr_3y,
       pow(last_nav / nav_5y, 1 / 5) - 1 AS cagr_5y
FROM starts
