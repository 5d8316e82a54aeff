WITH factors AS (
    SELECT price.amfi_code, price.date, price.nav,
           product(odd.ratio) FILTER (odd.anomaly = 'split' AND odd.date > price.date) AS factor,
           count(*) FILTER (odd.anomaly = 'slip' AND odd.date = price.date) > 0 AS slip
    FROM clean_nav_prices price LEFT JOIN nav_price_anomalies odd USING (amfi_code)
    GROUP BY ALL
),
sound AS (SELECT amfi_code, date, nav * coalesce(factor, 1) AS adjusted_nav FROM factors WHERE NOT slip)
SELECT amfi_code, date, nav, coalesce(factor, 1) AS split_factor, adjusted_nav,
       CASE WHEN slip THEN 'replaced' WHEN factor IS NULL THEN 'kept' ELSE 'rescaled' END AS action
FROM factors ASOF JOIN sound USING (amfi_code, date)
