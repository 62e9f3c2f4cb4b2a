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
)
SELECT transaction_month, affiliation_type, unique_member_count, total_transaction_count, total_transaction_amount,
       CASE WHEN (total_transaction_count) IS NULL OR (total_transaction_count) = 0 THEN NULL ELSE CAST(sign(total_transaction_amount) * sign(total_transaction_count) * (abs(total_transaction_amount) // abs(total_transaction_count)) AS BIGINT) END AS avg_transaction_amount,
       CASE WHEN (unique_member_count) IS NULL OR (unique_member_count) = 0 THEN NULL ELSE CAST(sign(total_transaction_amount) * sign(unique_member_count) * (abs(total_transaction_amount) // abs(unique_member_count)) AS BIGINT) END AS avg_member_amount, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _ingest_dt
FROM (
    SELECT transaction_month, affiliation_type, count(DISTINCT gid) AS unique_member_count,
           CAST(sum(frequency) AS BIGINT) AS total_transaction_count,
           CAST(sum(monetary) AS BIGINT) AS total_transaction_amount
    FROM ma GROUP BY transaction_month, affiliation_type
)
