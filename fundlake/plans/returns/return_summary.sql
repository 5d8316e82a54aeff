SELECT amfi_code, observations, mean_return, std_return, min_return, max_return
FROM return_distribution
