SELECT amfi_code, source, min(date) AS first_date, max(date) AS last_date,
       sum(days)::BIGINT AS day_count, arg_max(nav, date) AS last_nav,
       sum(nav * days) / sum(days) AS mean_nav
FROM reloaded_prices
GROUP BY ALL
