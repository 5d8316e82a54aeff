SELECT fund_name, min(nav) AS min_nav, max(nav) AS max_nav, avg(nav) AS mean_nav,
       stddev_samp(nav) AS std_nav
FROM nav_trends
GROUP BY ALL
