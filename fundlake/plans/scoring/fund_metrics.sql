SELECT * EXCLUDE (pairs)
FROM fund_cagr
LEFT JOIN sharpe_sortino USING (amfi_code)
LEFT JOIN alpha_beta USING (amfi_code)
LEFT JOIN max_drawdown USING (amfi_code)
LEFT JOIN fund_expense_ratios USING (amfi_code)
