SELECT amfi_code, drawdown AS max_drawdown, peak_date AS max_drawdown_start_date,
       date AS max_drawdown_end_date
FROM drawdown_series
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY drawdown, date) = 1
