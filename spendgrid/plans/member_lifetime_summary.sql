SELECT gid, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT CAST(date_trunc('month', transaction_date) AS DATE)) AS active_months, count(transaction_id) AS transactions,
       CAST(sum(transaction_amount) AS BIGINT) AS amount,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE affiliation_type = '集團內'), 0) AS BIGINT) AS in_group_amount,
       count(DISTINCT merchant_name) AS merchants
FROM txn_fact GROUP BY gid
