WITH priced AS (
    SELECT investor_id, amfi_code, amount, nav, transaction_type = 'Redemption' AS sold
    FROM (SELECT *, transaction_date AS date FROM clean_transactions)
    LEFT JOIN daily_prices USING (amfi_code, date)
    WHERE investor_id IS NOT NULL
),
latest AS (SELECT amfi_code, arg_max(nav, date) AS last_nav FROM daily_prices GROUP BY ALL)
SELECT investor_id, amfi_code,
       coalesce(sum(amount) FILTER (nav IS NOT NULL AND NOT sold), 0) AS invested,
       coalesce(sum(amount) FILTER (nav IS NOT NULL AND sold), 0) AS redeemed,
       coalesce(sum(if(sold, -amount, amount) / nav), 0) AS units,
       units * last_nav AS current_value,
       count(*) - count(nav) AS unpriced_count
FROM priced LEFT JOIN latest USING (amfi_code)
GROUP BY investor_id, amfi_code, last_nav
