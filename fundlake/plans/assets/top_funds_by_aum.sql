SELECT fund_name, sum(total_aum) AS total_aum
FROM build_fact_aum JOIN build_dim_fund USING (amfi_code)
GROUP BY fund_name
ORDER BY round(sum(total_aum), 2) DESC, fund_name
LIMIT 5
