SELECT *
FROM (
    SELECT investor_id,
           parse_date(transaction_date) AS transaction_date,
           amfi_code,
           CASE lower(strip(transaction_type))
               WHEN 'sip' THEN 'SIP'
               WHEN 'redemption' THEN 'Redemption'
               WHEN 'redeem' THEN 'Redemption'
               ELSE 'Lumpsum'
           END AS transaction_type,
           parse_number(amount_inr) AS amount,
           state,
           if(strip(kyc_status) IN ('Verified', 'Failed'), strip(kyc_status), 'Pending')
               AS kyc_status
    FROM investor_transactions
)
WHERE amfi_code IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0
