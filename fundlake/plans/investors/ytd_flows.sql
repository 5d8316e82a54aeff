SELECT sum(if(transaction_type = 'SIP', amount, 0)) AS total_sip_inflows,
       sum(if(transaction_type = 'Redemption', amount, 0)) AS total_redemptions
FROM clean_transactions
WHERE transaction_date >= DATE '2026-01-01'
