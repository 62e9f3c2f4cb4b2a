WITH dim AS (
    SELECT name, arg_min(affiliation_type, priority) AS affiliation_type,
           arg_min(merchant_category, priority) AS merchant_category,
           arg_min(sales_channel, priority) AS sales_channel
    FROM merchant_rules WHERE name <> '其他' GROUP BY name
    UNION ALL SELECT '其他', '集團外', '其他', '其他'
),
winners AS (
    SELECT p.place_name, min(r.priority) AS priority, arg_min(r.name, r.priority) AS name
    FROM (SELECT DISTINCT place_name FROM einvoices WHERE place_name IS NOT NULL AND place_name <> '') p
    JOIN merchant_rules r ON regexp_matches(p.place_name, r.pattern)
    GROUP BY p.place_name
),
labelled AS (
    SELECT e.*, coalesce(w.name, '其他') AS merchant_name, d.affiliation_type AS rule_affiliation,
           d.merchant_category, d.sales_channel
    FROM einvoices e
    LEFT JOIN winners w ON e.place_name = w.place_name
    LEFT JOIN dim d ON d.name = coalesce(w.name, '其他')
),
listed AS (
    SELECT DISTINCT invoice_number, _ingest_dt FROM group_invoice_lines
    WHERE seq_number = '001' AND invoice_number IS NOT NULL
)
SELECT merchant_name, count(*) AS overridden_rows, CAST(sum(amount) AS BIGINT) AS overridden_amount
FROM labelled l
WHERE rule_affiliation = '集團外'
  AND EXISTS (SELECT 1 FROM listed s WHERE s.invoice_number = l.invoice_number AND s._ingest_dt = l._ingest_dt)
GROUP BY merchant_name
