SELECT fund_house,
       year(transaction_date)::INT AS year,
       quarter(transaction_date)::INT AS quarter,
       transaction_type,
       count(*) AS transactions_count,
       sum(amount) AS total_amount
FROM clean_transactions JOIN build_dim_fund USING (amfi_code)
WHERE category = 'Equity' AND kyc_status = 'Verified'
GROUP BY ALL
