WITH mm AS (
    SELECT gid, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, affiliation_type, merchant_category, merchant_name,
           CAST(DATE '2025-12-31' - max(transaction_date) AS INTEGER) AS recency,
           count(transaction_id) AS frequency,
           CAST(sum(transaction_amount) AS BIGINT) AS monetary
    FROM txn_fact GROUP BY 1, 2, 3, 4, 5
),
ma AS (
    SELECT gid, transaction_month, affiliation_type, min(recency) AS recency,
           CAST(sum(frequency) AS BIGINT) AS frequency, CAST(sum(monetary) AS BIGINT) AS monetary
    FROM mm GROUP BY 1, 2, 3
),
totals AS (
    SELECT gid, transaction_month, CAST(sum(frequency) AS BIGINT) AS transactions,
           CAST(sum(monetary) AS BIGINT) AS amount
    FROM ma GROUP BY gid, transaction_month
),
merchants AS (
    SELECT gid, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, count(DISTINCT merchant_name) AS merchants
    FROM txn_fact GROUP BY 1, 2
)
SELECT t.gid, t.transaction_month, t.transactions, t.amount, m.merchants
FROM totals t JOIN merchants m
  ON m.gid IS NOT DISTINCT FROM t.gid AND m.transaction_month IS NOT DISTINCT FROM t.transaction_month
WHERE t.transactions >= 500
