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
fact AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, count(transaction_id) AS fact_transactions,
           CAST(sum(transaction_amount) AS BIGINT) AS fact_amount
    FROM txn_fact GROUP BY 1
),
ms AS (SELECT transaction_month, CAST(sum(frequency) AS BIGINT) AS t, CAST(sum(monetary) AS BIGINT) AS a FROM mm GROUP BY 1),
afs AS (SELECT transaction_month, CAST(sum(frequency) AS BIGINT) AS t, CAST(sum(monetary) AS BIGINT) AS a FROM ma GROUP BY 1)
SELECT f.transaction_month, f.fact_transactions, f.fact_amount,
       ms.t AS merchant_transactions, ms.a AS merchant_amount,
       afs.t AS affiliation_transactions, afs.a AS affiliation_amount,
       (f.fact_transactions IS NOT DISTINCT FROM ms.t AND f.fact_transactions IS NOT DISTINCT FROM afs.t
        AND f.fact_amount IS NOT DISTINCT FROM ms.a AND f.fact_amount IS NOT DISTINCT FROM afs.a) AS balanced
FROM fact f
LEFT JOIN ms ON ms.transaction_month IS NOT DISTINCT FROM f.transaction_month
LEFT JOIN afs ON afs.transaction_month IS NOT DISTINCT FROM f.transaction_month
