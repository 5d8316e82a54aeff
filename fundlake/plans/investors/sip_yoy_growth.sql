SELECT year, total_sip,
       total_sip / max(total_sip) OVER (ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) - 1
           AS yoy_growth
FROM (SELECT year(transaction_date)::INT AS year, sum(amount) AS total_sip FROM sips GROUP BY ALL)
