-- Cleaned recurring payments.
SELECT * FROM clean_transactions WHERE transaction_type = 'SIP'
