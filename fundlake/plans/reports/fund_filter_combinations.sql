SELECT DISTINCT fund_name, category, risk_level FROM build_dim_fund
