SELECT amfi_code, date, nav, price_date FROM daily_prices
