SELECT amfi_code, date, index_name, daily_return AS fund_return, benchmark_return
FROM daily_returns JOIN benchmark_returns USING (date)
WHERE index_name =
    if('NIFTY100' IN (SELECT index_name FROM clean_benchmarks), 'NIFTY100', 'NIFTY50')
