WITH places AS (
    SELECT place_name, count(*) AS row_count FROM einvoices GROUP BY place_name
),
winners AS (
    SELECT p.place_name, min(r.priority) AS priority, arg_min(r.name, r.priority) AS name
    FROM (SELECT DISTINCT place_name FROM einvoices WHERE place_name IS NOT NULL AND place_name <> '') p
    JOIN merchant_rules r ON regexp_matches(p.place_name, r.pattern)
    GROUP BY p.place_name
)
SELECT p.place_name, coalesce(w.name, '其他') AS merchant_name,
       CAST(w.priority AS INTEGER) AS rule_priority, p.row_count
FROM places p LEFT JOIN winners w ON p.place_name = w.place_name
