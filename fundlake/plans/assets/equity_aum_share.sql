SELECT amfi_code, date, fund_name, total_aum,
       100 * total_aum / nullif(sum(total_aum) OVER (PARTITION BY date), 0) AS weight_percentage
FROM build_fact_aum JOIN build_dim_fund USING (amfi_code)
WHERE lower(category) LIKE '%equity%'
