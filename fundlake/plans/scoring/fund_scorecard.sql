SELECT metrics.*, fund_name, fund_house, category, risk_level,
       places[1] AS return_3y_rank, places[2] AS sharpe_rank, places[3] AS alpha_rank,
       places[4] AS expense_ratio_rank, places[5] AS max_drawdown_rank,
       weighted_rank_sum, composite_score, composite_rank
FROM fund_metrics AS metrics
JOIN scored_funds USING (amfi_code)
LEFT JOIN build_dim_fund USING (amfi_code)
WHERE contest = 'market'
