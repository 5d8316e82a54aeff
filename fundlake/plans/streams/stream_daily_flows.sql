SELECT transaction_date, coalesce(category, 'Unknown') AS category,
       count(*) AS transactions_count,
       sum(if(transaction_type = 'SIP', amount, 0)) AS sip_amount,
       sum(if(transaction_type = 'Lumpsum', amount, 0)) AS lumpsum_amount,
       sum(if(transaction_type = 'Redemption', amount, 0)) AS redemption_amount
FROM clean_transactions LEFT JOIN build_dim_fund USING (amfi_code)
GROUP BY ALL
