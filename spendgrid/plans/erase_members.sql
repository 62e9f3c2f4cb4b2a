WITH erased(member) AS (VALUES ('h0000000000000001'), ('h0000000000000003')),
till AS (
    SELECT lower(regexp_replace(mid, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN (FROM erased) AS hit FROM till_receipts
),
invoices AS (
    SELECT invoice_number, lower(regexp_replace(gid, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN (FROM erased) AS hit FROM einvoices
),
fact AS (
    SELECT transaction_id, lower(regexp_replace(gid, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN (FROM erased) AS hit FROM txn_fact
),
numbers AS (
    SELECT invoice_number AS n FROM invoices WHERE hit AND invoice_number IS NOT NULL
    UNION SELECT transaction_id FROM fact WHERE hit AND transaction_id IS NOT NULL
),
hits AS (
    SELECT 'till_receipts' AS table_name, hit FROM till
    UNION ALL SELECT 'einvoices', hit FROM invoices
    UNION ALL SELECT 'txn_fact', hit FROM fact
    UNION ALL SELECT 'group_invoice_lines', invoice_number IN (FROM numbers) FROM group_invoice_lines
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (hit) AS erased_rows, count(*) FILTER (hit IS NOT TRUE) AS rows_left
FROM hits GROUP BY table_name
