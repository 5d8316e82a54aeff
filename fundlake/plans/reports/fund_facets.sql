SELECT facet, facet_value, count(*) AS fund_count
FROM (
    SELECT unnest(['fund_name', 'category', 'risk_level']) AS facet,
           unnest([fund_name, category, risk_level]) AS facet_value
    FROM build_dim_fund
)
GROUP BY ALL
