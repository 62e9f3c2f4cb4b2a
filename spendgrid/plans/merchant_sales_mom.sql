WITH mm AS (
    SELECT gid, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, affiliation_type, merchant_category, merchant_name,
           CAST(DATE '2025-12-31' - max(transaction_date) AS INTEGER) AS recency,
           count(transaction_id) AS frequency,
           CAST(sum(transaction_amount) AS BIGINT) AS monetary
    FROM txn_fact GROUP BY 1, 2, 3, 4, 5
),
s AS (
    SELECT transaction_month, affiliation_type, merchant_category, merchant_name, unique_member_count, total_transaction_count, total_transaction_amount,
       CASE WHEN (total_transaction_count) IS NULL OR (total_transaction_count) = 0 THEN NULL ELSE CAST(sign(total_transaction_amount) * sign(total_transaction_count) * (abs(total_transaction_amount) // abs(total_transaction_count)) AS BIGINT) END AS avg_transaction_amount,
       CASE WHEN (unique_member_count) IS NULL OR (unique_member_count) = 0 THEN NULL ELSE CAST(sign(total_transaction_amount) * sign(unique_member_count) * (abs(total_transaction_amount) // abs(unique_member_count)) AS BIGINT) END AS avg_member_amount
FROM (
    SELECT transaction_month, affiliation_type, merchant_category, merchant_name, count(DISTINCT gid) AS unique_member_count,
           CAST(sum(frequency) AS BIGINT) AS total_transaction_count,
           CAST(sum(monetary) AS BIGINT) AS total_transaction_amount
    FROM mm GROUP BY transaction_month, affiliation_type, merchant_category, merchant_name
)
),
c AS (SELECT * FROM s WHERE transaction_month IS NOT NULL)
SELECT c.transaction_month, c.affiliation_type, c.merchant_category, c.merchant_name,
       c.total_transaction_amount, p.total_transaction_amount AS prev_amount,
       c.total_transaction_amount - p.total_transaction_amount AS amount_change
FROM c LEFT JOIN c p
  ON p.transaction_month = CAST(c.transaction_month - INTERVAL 1 MONTH AS DATE)
 AND p.affiliation_type IS NOT DISTINCT FROM c.affiliation_type
 AND p.merchant_category IS NOT DISTINCT FROM c.merchant_category
 AND p.merchant_name IS NOT DISTINCT FROM c.merchant_name
