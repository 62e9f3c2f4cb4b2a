WITH f AS (
    SELECT *, coalesce(place_name = 'SunriseMart', false) AS till FROM txn_fact
    WHERE merchant_name = 'SunriseMart' AND transaction_date IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY gid, transaction_date, transaction_amount, till) AS n FROM f
),
doubles AS (
    SELECT t.gid, t.transaction_date, t.transaction_amount FROM numbered t
    JOIN numbered i USING (gid, transaction_date, transaction_amount, n) WHERE t.till AND NOT i.till
),
per_month AS (
    SELECT date_trunc('month', transaction_date) AS m, count(*) AS n, count(DISTINCT gid) AS members,
           sum(transaction_amount) AS amount
    FROM doubles GROUP BY m
)
SELECT CAST(date_trunc('month', f.transaction_date) AS DATE) AS transaction_month,
       count(*) FILTER (till) AS till_rows, count(*) FILTER (NOT till) AS invoice_rows,
       coalesce(any_value(d.n), 0) AS doubled_rows, coalesce(any_value(d.members), 0) AS doubled_members,
       CAST(sum(transaction_amount) AS BIGINT) AS reported_amount,
       CAST(coalesce(any_value(d.amount), 0) AS BIGINT) AS doubled_amount,
       CAST(sum(transaction_amount) - coalesce(any_value(d.amount), 0) AS BIGINT) AS net_amount
FROM f LEFT JOIN per_month d ON d.m = date_trunc('month', f.transaction_date)
GROUP BY transaction_month
