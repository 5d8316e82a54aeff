SELECT * EXCLUDE (pairs)
FROM alpha_beta
LEFT JOIN sharpe_sortino USING (amfi_code)
LEFT JOIN tracking_error USING (amfi_code)
LEFT JOIN build_dim_fund USING (amfi_code)
