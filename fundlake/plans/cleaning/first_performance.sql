-- Each fund's first row of reported performance.
SELECT *
FROM scheme_performance
WHERE amfi_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY line_no) = 1
