SELECT year(transaction_date)::INT AS year, transaction_type, count(*) AS row_count,
       sum(amount) AS total_amount
FROM clean_transactions
GROUP BY ALL
UNION ALL
SELECT NULL, 'Rejected', rejected, NULL
FROM (
    SELECT count(*) - (SELECT count(*) FROM clean_transactions) AS rejected
    FROM investor_transactions
)
WHERE rejected > 0
