SELECT date, sum(pow(weight_percentage / 100, 2)) AS hhi FROM equity_aum_share GROUP BY date
