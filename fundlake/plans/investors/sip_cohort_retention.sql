WITH cohorts AS (
    SELECT first_tx_year, count(DISTINCT investor_id) AS cohort_size FROM cohort_sips GROUP BY ALL
)
SELECT first_tx_year, year(transaction_date)::INT AS year, cohort_size,
       count(DISTINCT investor_id) AS active_investors,
       active_investors / cohort_size AS retention,
       sum(amount) AS total_sip
FROM cohort_sips JOIN cohorts USING (first_tx_year)
GROUP BY first_tx_year, year, cohort_size
