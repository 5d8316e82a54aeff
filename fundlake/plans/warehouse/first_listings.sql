-- Each fund's first row in the master.
SELECT *
FROM fund_master
WHERE amfi_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY line_no) = 1
