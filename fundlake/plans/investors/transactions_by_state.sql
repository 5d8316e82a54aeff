SELECT state, count(*) AS transactions_count, sum(amount) AS total_amount
FROM clean_transactions
GROUP BY state
