-- Recurring payments of known investors, each with the year of its investor's first.
SELECT *, year(min(transaction_date) OVER (PARTITION BY investor_id))::INT AS first_tx_year
FROM sips
WHERE investor_id IS NOT NULL
