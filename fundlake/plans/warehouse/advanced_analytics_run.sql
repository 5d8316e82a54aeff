SELECT 'tail_risk_report' AS report, count(*) AS row_count, sum(abs(cvar_95)) AS control_total
FROM tail_risk_report
UNION ALL SELECT 'rolling_sharpe', count(*), sum(abs(sharpe_ratio)) FROM rolling_sharpe
UNION ALL SELECT 'sip_cohorts', count(*), sum(abs(total_invested)) FROM sip_cohorts
UNION ALL SELECT 'sip_continuity', count(*), sum(abs(mean_gap_days)) FROM sip_continuity
UNION ALL SELECT 'aum_concentration', count(*), sum(abs(hhi)) FROM aum_concentration
UNION ALL SELECT 'nav_projection_bands', count(*), sum(abs(p50)) FROM nav_projection_bands
