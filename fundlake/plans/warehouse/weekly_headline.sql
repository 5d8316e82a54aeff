SELECT count(*) AS fund_count,
       max(avg_daily_return) AS best_avg_daily_return,
       first(
           fund_name
           ORDER BY round(stddev_daily_return, 10), round(avg_daily_return, 10) DESC, amfi_code
       ) FILTER (stddev_daily_return IS NOT NULL) AS most_stable_fund
FROM weekly_performance_report
