WITH winners AS (
    SELECT p.place_name, min(r.priority) AS priority, arg_min(r.name, r.priority) AS name
    FROM (SELECT DISTINCT place_name FROM einvoices WHERE place_name IS NOT NULL AND place_name <> '') p
    JOIN merchant_rules r ON regexp_matches(p.place_name, r.pattern)
    GROUP BY p.place_name
)
SELECT e.invoice_number, e.place_name, e._ingest_dt, coalesce(w.name, '其他') AS merchant_name
FROM einvoices e LEFT JOIN winners w ON e.place_name = w.place_name
