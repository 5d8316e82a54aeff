WITH latest AS (
    SELECT *
    FROM build_fact_aum
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY date DESC, total_aum DESC) = 1
)
SELECT category,
       sum(total_aum) AS category_aum,
       sum(total_aum) / (SELECT nullif(sum(total_aum), 0) FROM build_fact_aum) AS portfolio_weight,
       sum(total_aum) / (SELECT nullif(sum(total_aum), 0) FROM latest) AS latest_weight
FROM latest JOIN build_dim_fund USING (amfi_code)
GROUP BY category
