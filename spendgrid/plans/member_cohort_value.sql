WITH f AS (
    SELECT gid, CAST(date_trunc('month', transaction_date) AS DATE) AS m, transaction_amount
    FROM txn_fact WHERE transaction_date <= DATE '2025-12-31'
),
cohort AS (SELECT gid, min(m) AS cohort_month FROM f GROUP BY gid),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size, unnest(range(0, date_diff('month', cohort_month, DATE '2025-12-01') + 1)) AS month_number
    FROM cohort GROUP BY cohort_month
),
seen AS (
    SELECT cohort_month, date_diff('month', cohort_month, m) AS month_number, count(DISTINCT gid) AS active_members,
           sum(transaction_amount) AS amount
    FROM f JOIN cohort USING (gid) GROUP BY ALL
)
SELECT cohort_month, CAST(month_number AS INTEGER) AS month_number, cohort_size, coalesce(active_members, 0) AS active_members,
       coalesce(active_members, 0) / cohort_size AS retention, CAST(coalesce(amount, 0) AS BIGINT) AS amount,
       CAST(sum(coalesce(amount, 0)) OVER (PARTITION BY cohort_month ORDER BY month_number) AS BIGINT) AS cumulative_amount
FROM sizes LEFT JOIN seen USING (cohort_month, month_number)
