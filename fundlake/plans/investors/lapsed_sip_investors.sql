SELECT investor_id, count(*) AS total_sips, max(transaction_date) AS last_date
FROM sips
GROUP BY investor_id
HAVING total_sips >= 3 AND last_date <= DATE '2026-03-31' - 45
