WITH spans AS (
    SELECT amfi_code, min(date) AS first_date, max(date) AS last_date
    FROM clean_nav_prices
    GROUP BY ALL
),
horizons AS (
    SELECT amfi_code, first_date, last_date,
           unnest([1, 3, 5]) AS years,
           unnest([return_1yr_pct, return_3yr_pct, return_5yr_pct]) AS reported,
           unnest([cagr_1y, cagr_3y, cagr_5y]) AS computed
    FROM fund_cagr JOIN spans USING (amfi_code) FULL JOIN first_performance USING (amfi_code)
)
SELECT amfi_code, years,
       parse_number(reported) AS reported_pct,
       100 * computed AS computed_pct,
       reported_pct - computed_pct AS gap_pct,
       coalesce(first_date <= last_date - to_years(years), false) AS full_history
FROM horizons
