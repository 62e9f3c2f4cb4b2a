WITH pairs AS (
    SELECT invoice_number, gid, invoice_date, count(*) AS n
    FROM einvoices WHERE invoice_number IS NOT NULL GROUP BY invoice_number, gid, invoice_date
)
SELECT invoice_number, count(*) AS key_count, CAST(sum(n) AS BIGINT) AS row_count,
       count(DISTINCT gid) + max(CASE WHEN gid IS NULL THEN 1 ELSE 0 END) AS distinct_gids,
       count(DISTINCT invoice_date) + max(CASE WHEN invoice_date IS NULL THEN 1 ELSE 0 END) AS distinct_dates
FROM pairs GROUP BY invoice_number HAVING count(*) > 1
