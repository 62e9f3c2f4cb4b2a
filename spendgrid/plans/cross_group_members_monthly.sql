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
per_member AS (
    SELECT transaction_month, gid,
           bool_or(affiliation_type = '集團內') AS i, bool_or(affiliation_type = '集團外') AS o
    FROM ma WHERE affiliation_type IN ('集團內', '集團外') AND gid IS NOT NULL
    GROUP BY transaction_month, gid
)
SELECT transaction_month,
       count(*) FILTER (WHERE i AND NOT o) AS inside_only,
       count(*) FILTER (WHERE o AND NOT i) AS outside_only,
       count(*) FILTER (WHERE i AND o) AS both
FROM per_member GROUP BY transaction_month
