SELECT amfi_code, fund_name, parse_number(expense_ratio_pct) AS expense_ratio
FROM scheme_performance JOIN build_dim_fund USING (amfi_code)
WHERE expense_ratio >= 0.1 AND expense_ratio < 1
