WITH records AS (
    SELECT 'fund_master' AS dataset, count(*) AS rows_in, count(DISTINCT t) AS rows_out
    FROM (SELECT * EXCLUDE (line_no) FROM fund_master) AS t
    UNION ALL
    SELECT 'nav_history', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (line_no) FROM nav_history) AS t
    UNION ALL
    SELECT 'aum_by_fund_house', count(*), count(DISTINCT t) FROM aum_by_fund_house AS t
    UNION ALL
    SELECT 'monthly_sip_inflows', count(*), count(DISTINCT t) FROM monthly_sip_inflows AS t
    UNION ALL
    SELECT 'industry_folio_count', count(*), count(DISTINCT t) FROM industry_folio_count AS t
)
SELECT dataset, dataset || '_clean' AS output_name, rows_in, rows_out,
       rows_in - rows_out AS rows_removed
FROM records
