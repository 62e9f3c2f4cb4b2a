WITH mm AS (
    SELECT gid, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, affiliation_type, merchant_category, merchant_name,
           CAST(DATE '2025-12-31' - max(transaction_date) AS INTEGER) AS recency,
           count(transaction_id) AS frequency,
           CAST(sum(transaction_amount) AS BIGINT) AS monetary
    FROM txn_fact GROUP BY 1, 2, 3, 4, 5
)
SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _ingest_dt FROM mm
