SELECT amfi_code, league AS sub_category, peer_count, weighted_rank_sum, composite_score,
       composite_rank
FROM scored_funds
WHERE contest = 'peers'
