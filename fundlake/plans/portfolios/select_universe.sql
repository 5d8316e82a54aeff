WITH candidates AS (
    SELECT amfi_code, coalesce(scheme_name, 'Unknown') AS fund_name, line_no
    FROM first_listings
    QUALIFY row_number() OVER (PARTITION BY fund_name ORDER BY line_no) = 1
),
keywords AS (
    SELECT request_id, unnest(fund_keywords) AS keyword,
           generate_subscripts(fund_keywords, 1) AS choice
    FROM advice_requests
),
offers AS (
    SELECT request_id, amfi_code, fund_name, 'keyword' AS source, [0, choice, line_no] AS priority
    FROM keywords JOIN candidates ON try(regexp_matches(fund_name, keyword, 'i'))
    UNION ALL
    SELECT request_id, amfi_code, fund_name, 'fallback', [1, 0, first_line]
    FROM candidates
    JOIN (SELECT amfi_code, min(line_no) AS first_line FROM valid_prices GROUP BY ALL)
        USING (amfi_code)
    JOIN advice_requests ON fund_keywords IS NOT NULL
),
once AS (
    SELECT *
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY request_id, amfi_code ORDER BY priority) = 1
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY priority)::INT AS position,
       amfi_code, fund_name, source
FROM once
QUALIFY position <= 5
