WITH listed AS (
    SELECT DISTINCT invoice_number, _ingest_dt FROM group_invoice_lines
    WHERE seq_number = '001' AND invoice_number IS NOT NULL
),
first_seen AS (
    SELECT invoice_number, min(_ingest_dt) AS first_dt FROM einvoices
    WHERE invoice_number IS NOT NULL GROUP BY invoice_number
)
SELECT l.invoice_number, l._ingest_dt, f.first_dt AS first_invoice_ingest_dt,
       f.first_dt IS NOT NULL AS seen_elsewhere
FROM listed l LEFT JOIN first_seen f ON f.invoice_number = l.invoice_number
WHERE NOT EXISTS (SELECT 1 FROM einvoices e
                  WHERE e.invoice_number = l.invoice_number AND e._ingest_dt = l._ingest_dt)
