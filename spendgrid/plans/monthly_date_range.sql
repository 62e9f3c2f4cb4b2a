SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, min(transaction_date) AS start_date,
       max(transaction_date) AS end_date
FROM txn_fact GROUP BY 1
