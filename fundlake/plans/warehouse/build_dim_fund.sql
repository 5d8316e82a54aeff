SELECT amfi_code,
       coalesce(scheme_name, 'Unknown') AS fund_name,
       coalesce(fund_house, 'Unknown') AS fund_house,
       coalesce(category, 'Unknown') AS category,
       coalesce(risk_category, 'Unknown') AS risk_level
FROM first_listings
