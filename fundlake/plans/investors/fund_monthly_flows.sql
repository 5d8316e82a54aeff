WITH flows AS (
    SELECT amfi_code, date_trunc('month', transaction_date)::DATE AS start,
           sum(if(transaction_type = 'SIP', amount, 0)) AS sip_amount,
           sum(if(transaction_type = 'Lumpsum', amount, 0)) AS lumpsum_amount,
           sum(if(transaction_type = 'Redemption', amount, 0)) AS redemption_amount,
           count(DISTINCT investor_id) AS investors
    FROM clean_transactions
    GROUP BY ALL
),
closing AS (
    SELECT amfi_code, date_trunc('month', date)::DATE AS start, arg_max(nav, date) AS closing_nav
    FROM daily_prices
    GROUP BY ALL
),
opening AS (SELECT amfi_code, date + 1 AS start, nav AS opening_nav FROM daily_prices)
SELECT amfi_code, strftime(start, '%Y-%m') AS month, sip_amount, lumpsum_amount, redemption_amount,
       sip_amount + lumpsum_amount - redemption_amount AS net_flow, investors,
       closing_nav / opening_nav - 1 AS month_return
FROM flows LEFT JOIN closing USING (amfi_code, start) LEFT JOIN opening USING (amfi_code, start)
