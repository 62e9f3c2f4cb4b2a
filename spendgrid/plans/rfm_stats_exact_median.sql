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
SELECT 'merchant' AS grain, 'recency' AS metric, transaction_month, affiliation_type, merchant_category, merchant_name,
       unique_member_count, avg_value, min_value, max_value, median_value
FROM (SELECT transaction_month, affiliation_type, merchant_category, merchant_name, count(DISTINCT gid) AS unique_member_count,
       CAST(CASE WHEN (count(recency)) IS NULL OR (count(recency)) = 0 THEN NULL ELSE CAST(sign(sum(recency)) * sign(count(recency)) * (abs(sum(recency)) // abs(count(recency))) AS BIGINT) END AS BIGINT) AS avg_value,
       CAST(min(recency) AS BIGINT) AS min_value,
       CAST(max(recency) AS BIGINT) AS max_value,
       CAST(max(CASE WHEN rn = ceil(n / 2.0) THEN recency END) AS BIGINT) AS median_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_month, affiliation_type, merchant_category, merchant_name ORDER BY recency NULLS LAST) AS rn,
           count(recency) OVER (PARTITION BY transaction_month, affiliation_type, merchant_category, merchant_name) AS n
    FROM mm
) GROUP BY transaction_month, affiliation_type, merchant_category, merchant_name)
UNION ALL
SELECT 'merchant' AS grain, 'frequency' AS metric, transaction_month, affiliation_type, merchant_category, merchant_name,
       unique_member_count, avg_value, min_value, max_value, median_value
FROM (SELECT transaction_month, affiliation_type, merchant_category, merchant_name, count(DISTINCT gid) AS unique_member_count,
       CAST(CASE WHEN (count(frequency)) IS NULL OR (count(frequency)) = 0 THEN NULL ELSE CAST(sign(sum(frequency)) * sign(count(frequency)) * (abs(sum(frequency)) // abs(count(frequency))) AS BIGINT) END AS BIGINT) AS avg_value,
       CAST(min(frequency) AS BIGINT) AS min_value,
       CAST(max(frequency) AS BIGINT) AS max_value,
       CAST(max(CASE WHEN rn = ceil(n / 2.0) THEN frequency END) AS BIGINT) AS median_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_month, affiliation_type, merchant_category, merchant_name ORDER BY frequency NULLS LAST) AS rn,
           count(frequency) OVER (PARTITION BY transaction_month, affiliation_type, merchant_category, merchant_name) AS n
    FROM mm
) GROUP BY transaction_month, affiliation_type, merchant_category, merchant_name)
UNION ALL
SELECT 'merchant' AS grain, 'monetary' AS metric, transaction_month, affiliation_type, merchant_category, merchant_name,
       unique_member_count, avg_value, min_value, max_value, median_value
FROM (SELECT transaction_month, affiliation_type, merchant_category, merchant_name, count(DISTINCT gid) AS unique_member_count,
       CAST(CASE WHEN (count(monetary)) IS NULL OR (count(monetary)) = 0 THEN NULL ELSE CAST(sign(sum(monetary)) * sign(count(monetary)) * (abs(sum(monetary)) // abs(count(monetary))) AS BIGINT) END AS BIGINT) AS avg_value,
       CAST(min(monetary) AS BIGINT) AS min_value,
       CAST(max(monetary) AS BIGINT) AS max_value,
       CAST(max(CASE WHEN rn = ceil(n / 2.0) THEN monetary END) AS BIGINT) AS median_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_month, affiliation_type, merchant_category, merchant_name ORDER BY monetary NULLS LAST) AS rn,
           count(monetary) OVER (PARTITION BY transaction_month, affiliation_type, merchant_category, merchant_name) AS n
    FROM mm
) GROUP BY transaction_month, affiliation_type, merchant_category, merchant_name)
UNION ALL
SELECT 'affiliation' AS grain, 'recency' AS metric, transaction_month, affiliation_type, CAST(NULL AS VARCHAR) AS merchant_category, CAST(NULL AS VARCHAR) AS merchant_name,
       unique_member_count, avg_value, min_value, max_value, median_value
FROM (SELECT transaction_month, affiliation_type, count(DISTINCT gid) AS unique_member_count,
       CAST(CASE WHEN (count(recency)) IS NULL OR (count(recency)) = 0 THEN NULL ELSE CAST(sign(sum(recency)) * sign(count(recency)) * (abs(sum(recency)) // abs(count(recency))) AS BIGINT) END AS BIGINT) AS avg_value,
       CAST(min(recency) AS BIGINT) AS min_value,
       CAST(max(recency) AS BIGINT) AS max_value,
       CAST(max(CASE WHEN rn = ceil(n / 2.0) THEN recency END) AS BIGINT) AS median_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_month, affiliation_type ORDER BY recency NULLS LAST) AS rn,
           count(recency) OVER (PARTITION BY transaction_month, affiliation_type) AS n
    FROM ma
) GROUP BY transaction_month, affiliation_type)
UNION ALL
SELECT 'affiliation' AS grain, 'frequency' AS metric, transaction_month, affiliation_type, CAST(NULL AS VARCHAR) AS merchant_category, CAST(NULL AS VARCHAR) AS merchant_name,
       unique_member_count, avg_value, min_value, max_value, median_value
FROM (SELECT transaction_month, affiliation_type, count(DISTINCT gid) AS unique_member_count,
       CAST(CASE WHEN (count(frequency)) IS NULL OR (count(frequency)) = 0 THEN NULL ELSE CAST(sign(sum(frequency)) * sign(count(frequency)) * (abs(sum(frequency)) // abs(count(frequency))) AS BIGINT) END AS BIGINT) AS avg_value,
       CAST(min(frequency) AS BIGINT) AS min_value,
       CAST(max(frequency) AS BIGINT) AS max_value,
       CAST(max(CASE WHEN rn = ceil(n / 2.0) THEN frequency END) AS BIGINT) AS median_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_month, affiliation_type ORDER BY frequency NULLS LAST) AS rn,
           count(frequency) OVER (PARTITION BY transaction_month, affiliation_type) AS n
    FROM ma
) GROUP BY transaction_month, affiliation_type)
UNION ALL
SELECT 'affiliation' AS grain, 'monetary' AS metric, transaction_month, affiliation_type, CAST(NULL AS VARCHAR) AS merchant_category, CAST(NULL AS VARCHAR) AS merchant_name,
       unique_member_count, avg_value, min_value, max_value, median_value
FROM (SELECT transaction_month, affiliation_type, count(DISTINCT gid) AS unique_member_count,
       CAST(CASE WHEN (count(monetary)) IS NULL OR (count(monetary)) = 0 THEN NULL ELSE CAST(sign(sum(monetary)) * sign(count(monetary)) * (abs(sum(monetary)) // abs(count(monetary))) AS BIGINT) END AS BIGINT) AS avg_value,
       CAST(min(monetary) AS BIGINT) AS min_value,
       CAST(max(monetary) AS BIGINT) AS max_value,
       CAST(max(CASE WHEN rn = ceil(n / 2.0) THEN monetary END) AS BIGINT) AS median_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_month, affiliation_type ORDER BY monetary NULLS LAST) AS rn,
           count(monetary) OVER (PARTITION BY transaction_month, affiliation_type) AS n
    FROM ma
) GROUP BY transaction_month, affiliation_type)
