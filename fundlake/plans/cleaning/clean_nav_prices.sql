SELECT amfi_code, date, nav
FROM valid_prices
QUALIFY row_number() OVER (PARTITION BY amfi_code, date ORDER BY line_no) = 1
