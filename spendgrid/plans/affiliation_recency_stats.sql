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
SELECT transaction_month, affiliation_type, count(DISTINCT gid) AS unique_member_count,
       CAST(CASE WHEN (count(recency)) IS NULL OR (count(recency)) = 0 THEN NULL ELSE CAST(sign(sum(recency)) * sign(count(recency)) * (abs(sum(recency)) // abs(count(recency))) AS BIGINT) END AS INTEGER) AS avg_recency,
       CAST(min(recency) AS INTEGER) AS min_recency,
       CAST(max(recency) AS INTEGER) AS max_recency,
       CAST(max(CASE WHEN rn = ceil(n / 2.0) THEN recency END) AS INTEGER) AS median_recency, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _ingest_dt
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_month, affiliation_type ORDER BY recency NULLS LAST) AS rn,
           count(recency) OVER (PARTITION BY transaction_month, affiliation_type) AS n
    FROM ma
) GROUP BY transaction_month, affiliation_type
