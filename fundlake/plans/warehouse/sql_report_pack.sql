SELECT 'top_funds_by_aum' AS report, count(*) AS row_count, sum(total_aum) AS control_total
FROM top_funds_by_aum
UNION ALL SELECT 'monthly_avg_nav', count(*), sum(avg_nav) FROM monthly_avg_nav
UNION ALL SELECT 'sip_yoy_growth', count(*), sum(total_sip) FROM sip_yoy_growth
UNION ALL SELECT 'transactions_by_state', count(*), sum(total_amount) FROM transactions_by_state
UNION ALL SELECT 'low_cost_funds', count(*), sum(expense_ratio) FROM low_cost_funds
UNION ALL SELECT 'top_volatile_funds', count(*), sum(nav_volatility) FROM top_volatile_funds
UNION ALL SELECT 'lapsed_sip_investors', count(*), sum(total_sips) FROM lapsed_sip_investors
UNION ALL SELECT 'ytd_flows', count(*), sum(total_sip_inflows) FROM ytd_flows
UNION ALL SELECT 'category_allocation', count(*), sum(category_aum) FROM category_allocation
UNION ALL SELECT 'nav_moving_average', count(*), sum(ma_30) FROM nav_moving_average
