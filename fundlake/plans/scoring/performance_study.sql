SELECT amfi_code, sharpe_ratio, sortino_ratio, places[2] AS sharpe_rank, places[6] AS sortino_rank,
       slope_pval, expense_ratio, composite_score, composite_rank
FROM scored_funds LEFT JOIN regression_inference USING (amfi_code)
WHERE contest = 'master costs'
