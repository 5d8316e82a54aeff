SELECT investor_id, mean_gap_days, status FROM stream_sip_status WHERE total_sips >= 6
