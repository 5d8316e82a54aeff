SELECT amfi_code, parse_number(expense_ratio_pct) AS expense_ratio FROM first_performance
