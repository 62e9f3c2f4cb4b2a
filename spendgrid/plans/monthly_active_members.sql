SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, count(DISTINCT gid) AS active_members,
       count(transaction_id) AS transactions, CAST(sum(transaction_amount) AS BIGINT) AS amount
FROM txn_fact GROUP BY 1
