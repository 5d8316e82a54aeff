SELECT investor_id, count(*) AS total_sips, min(day) AS first_date, max(day) AS last_date,
       avg(gap) AS mean_gap_days,
       CASE WHEN total_sips >= 6 THEN if(mean_gap_days > 35, 'at-risk', 'active') END AS status,
       total_sips >= 3 AND last_date <= DATE '2026-03-31' - 45 AS lapsed
FROM (
    SELECT investor_id, transaction_date AS day,
           day - lag(day) OVER (PARTITION BY investor_id ORDER BY day) AS gap
    FROM sips
    WHERE investor_id IS NOT NULL
)
GROUP BY investor_id
