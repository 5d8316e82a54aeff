SELECT amfi_code, date, total_aum
FROM (
    SELECT fund_house, parse_date(date) AS date, parse_number(aum_crore) AS total_aum
    FROM aum_by_fund_house
)
JOIN build_dim_fund USING (fund_house)
WHERE date IS NOT NULL AND total_aum IS NOT NULL
