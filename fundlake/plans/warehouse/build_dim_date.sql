SELECT date_id,
       day(date_id)::INT AS day,
       month(date_id)::INT AS month,
       year(date_id)::INT AS year,
       quarter(date_id)::INT AS quarter,
       (isodow(date_id) >= 6)::INT AS is_weekend
FROM (
    SELECT date AS date_id FROM daily_prices
    UNION SELECT transaction_date FROM clean_transactions
    UNION SELECT parse_date(date) FROM aum_by_fund_house
)
WHERE date_id IS NOT NULL
