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
s AS (
    SELECT gid, transaction_month,
           CAST(coalesce(sum(CASE WHEN affiliation_type = '集團內' THEN monetary END), 0) AS BIGINT) AS in_group_amount,
           CAST(sum(monetary) AS BIGINT) AS total_amount
    FROM ma GROUP BY gid, transaction_month
)
SELECT *, CASE WHEN total_amount > 0 THEN in_group_amount / total_amount END AS in_group_share FROM s
