SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY amfi_code)::INT AS position,
       investor_id, risk_level, amfi_code, fund_name, category
FROM (
    SELECT request_id, investor_id,
           CASE lower(strip(risk_appetite))
               WHEN 'low' THEN 'Low' WHEN 'high' THEN 'High' ELSE 'Moderate'
           END AS risk_level
    FROM advice_requests
)
JOIN build_dim_fund USING (risk_level)
QUALIFY position <= 3
