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
       CAST(CASE WHEN (count(monetary)) IS NULL OR (count(monetary)) = 0 THEN NULL ELSE CAST(sign(sum(monetary)) * sign(count(monetary)) * (abs(sum(monetary)) // abs(count(monetary))) AS BIGINT) END AS BIGINT) AS avg_monetary,
       CAST(min(monetary) AS BIGINT) AS min_monetary,
       CAST(max(monetary) AS BIGINT) AS max_monetary,
       CAST(max(CASE WHEN rn = ceil(n / 2.0) THEN monetary END) AS BIGINT) AS median_monetary, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _ingest_dt
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_month, affiliation_type ORDER BY monetary NULLS LAST) AS rn,
           count(monetary) OVER (PARTITION BY transaction_month, affiliation_type) AS n
    FROM ma
) GROUP BY transaction_month, affiliation_type
