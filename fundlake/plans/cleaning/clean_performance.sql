SELECT amfi_code,
       parse_number(return_1yr_pct) AS return_1y,
       parse_number(return_3yr_pct) AS return_3y,
       parse_number(return_5yr_pct) AS return_5y,
       parse_number(expense_ratio_pct) AS expense_ratio,
       if(return_1y > 100 OR return_1y < -50, 1, 0) AS is_anomaly
FROM scheme_performance
WHERE amfi_code IS NOT NULL AND expense_ratio BETWEEN 0.1 AND 2.5
