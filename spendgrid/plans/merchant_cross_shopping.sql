WITH mm AS (
    SELECT gid, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, affiliation_type, merchant_category, merchant_name,
           CAST(DATE '2025-12-31' - max(transaction_date) AS INTEGER) AS recency,
           count(transaction_id) AS frequency,
           CAST(sum(transaction_amount) AS BIGINT) AS monetary
    FROM txn_fact GROUP BY 1, 2, 3, 4, 5
),
b AS (
    SELECT DISTINCT transaction_month, gid, merchant_name FROM mm
    WHERE transaction_month IS NOT NULL AND merchant_name IS NOT NULL AND gid IS NOT NULL
)
SELECT x.transaction_month, x.merchant_name AS merchant_a, y.merchant_name AS merchant_b,
       count(DISTINCT x.gid) AS shared_members
FROM b x JOIN b y
  ON x.transaction_month = y.transaction_month AND x.gid = y.gid AND x.merchant_name < y.merchant_name
GROUP BY 1, 2, 3
