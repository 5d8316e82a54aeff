WITH neighbours AS (
    SELECT *,
           lag(nav) OVER fund AS previous_nav,
           lead(nav) OVER fund AS next_nav,
           (date - lag(date) OVER fund)::INT AS days_since_previous,
           quantile_disc(nav, 0.5) OVER (fund ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS usual
    FROM clean_nav_prices
    WINDOW fund AS (PARTITION BY amfi_code ORDER BY date)
),
slips AS (
    SELECT *,
           previous_nav IS NOT NULL AND next_nav IS NOT NULL AND (
               nav > 1.5 * greatest(previous_nav, next_nav, usual)
               OR nav * 1.5 < least(previous_nav, next_nav, usual)
           ) AS slip
    FROM neighbours
),
levels AS (
    SELECT *, lag(if(slip, NULL, nav) IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY date) AS level
    FROM slips
)
SELECT amfi_code, date,
       CASE WHEN slip THEN 'slip'
            WHEN nav > level * 1.5 OR level > nav * 1.5 THEN if(next_nav IS NULL, 'unconfirmed', 'split')
            WHEN days_since_previous > 30 THEN 'gap'
       END AS anomaly,
       nav, previous_nav, nav / level AS ratio, days_since_previous
FROM levels
WHERE anomaly IS NOT NULL
