WITH mm AS (
    SELECT gid, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, affiliation_type, merchant_category, merchant_name,
           CAST(DATE '2025-12-31' - max(transaction_date) AS INTEGER) AS recency,
           count(transaction_id) AS frequency,
           CAST(sum(transaction_amount) AS BIGINT) AS monetary
    FROM txn_fact GROUP BY 1, 2, 3, 4, 5
)
SELECT transaction_month, affiliation_type, merchant_category, merchant_name, count(monetary) AS members,
       CAST(max(CASE WHEN rn = ceil(0.25 * n) THEN monetary END) AS BIGINT) AS p25,
       CAST(max(CASE WHEN rn = ceil(0.5 * n) THEN monetary END) AS BIGINT) AS p50,
       CAST(max(CASE WHEN rn = ceil(0.75 * n) THEN monetary END) AS BIGINT) AS p75,
       CAST(max(CASE WHEN rn = ceil(0.9 * n) THEN monetary END) AS BIGINT) AS p90
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_month, affiliation_type, merchant_category, merchant_name ORDER BY monetary NULLS LAST) AS rn,
           count(monetary) OVER (PARTITION BY transaction_month, affiliation_type, merchant_category, merchant_name) AS n
    FROM mm
) GROUP BY transaction_month, affiliation_type, merchant_category, merchant_name
