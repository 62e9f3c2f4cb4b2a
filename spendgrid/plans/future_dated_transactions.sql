SELECT gid, transaction_id, transaction_date, merchant_name, transaction_amount,
       CAST(transaction_date - DATE '2025-12-31' AS INTEGER) AS days_ahead
FROM txn_fact WHERE transaction_date > DATE '2025-12-31'
