WITH ranged AS (
    SELECT *, min(daily_return) OVER fund AS low, max(daily_return) OVER fund - low AS span
    FROM daily_returns
    WINDOW fund AS (PARTITION BY amfi_code)
),
binned AS (
    SELECT *, if(span = 0, 1, least(floor(50 * (daily_return - low) / span) + 1, 50))::INT AS bin
    FROM ranged
)
SELECT amfi_code, bin, low + (bin - 1) * span / 50 AS bin_lower, low + bin * span / 50 AS bin_upper,
       count(*) AS observations
FROM binned
GROUP BY ALL
