SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, count(*) AS row_count,
       CAST(sum(transaction_amount) AS BIGINT) AS amount
FROM txn_fact GROUP BY 1
