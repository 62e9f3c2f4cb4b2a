SELECT 'till' AS feed, _ingest_dt, count(*) AS rows, count(DISTINCT _source_file) AS files,
       count(DISTINCT mid) AS members, CAST(sum(total_sm_of_mny) AS BIGINT) AS total_amount,
       min(data_date) AS min_date, max(data_date) AS max_date
FROM till_receipts GROUP BY _ingest_dt
UNION ALL
SELECT 'invoice', _ingest_dt, count(*), count(DISTINCT _source_file), count(DISTINCT gid),
       CAST(sum(amount) AS BIGINT), min(invoice_date), max(invoice_date)
FROM einvoices GROUP BY _ingest_dt
UNION ALL
SELECT 'group_lines', _ingest_dt, count(*), NULL, NULL, CAST(sum(line_amount) AS BIGINT), NULL, NULL
FROM group_invoice_lines GROUP BY _ingest_dt
