SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, merchant_name,
       count(*) FILTER (WHERE affiliation_type = '集團內') AS inside_rows,
       CAST(sum(transaction_amount) FILTER (WHERE affiliation_type = '集團內') AS BIGINT) AS inside_amount,
       count(*) FILTER (WHERE affiliation_type = '集團外') AS outside_rows,
       CAST(sum(transaction_amount) FILTER (WHERE affiliation_type = '集團外') AS BIGINT) AS outside_amount
FROM txn_fact WHERE transaction_date IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE affiliation_type = '集團內') > 0
   AND count(*) FILTER (WHERE affiliation_type = '集團外') > 0
