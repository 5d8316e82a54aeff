-- Every usable raw price, repeats of a day included.
SELECT *
FROM (
    SELECT line_no, amfi_code, parse_date(date) AS date, parse_number(nav) AS nav FROM nav_history
)
WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND nav > 0
