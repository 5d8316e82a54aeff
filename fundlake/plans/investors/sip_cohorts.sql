SELECT first_tx_year, avg(amount) AS avg_sip_amount, sum(amount) AS total_invested,
       first(amfi_code ORDER BY fund_sips DESC, amfi_code) AS amfi_code
FROM (SELECT *, count(*) OVER (PARTITION BY first_tx_year, amfi_code) AS fund_sips FROM cohort_sips)
GROUP BY first_tx_year
