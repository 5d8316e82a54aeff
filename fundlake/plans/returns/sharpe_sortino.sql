SELECT amfi_code,
       if(count(DISTINCT r) > 1, (avg(r) * 252 - 0.065) / (stddev_samp(r) * sqrt(252)), NULL)
           AS sharpe_ratio,
       if(count(DISTINCT loss) > 1, (avg(r) * 252 - 0.065) / (stddev_samp(loss) * sqrt(252)), NULL)
           AS sortino_ratio
FROM (SELECT amfi_code, daily_return AS r, if(r < 0, r, NULL) AS loss FROM daily_returns)
GROUP BY amfi_code
