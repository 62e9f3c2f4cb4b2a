WITH winners AS (
    SELECT p.place_name, min(r.priority) AS priority, arg_min(r.name, r.priority) AS name
    FROM (SELECT DISTINCT place_name FROM einvoices WHERE place_name IS NOT NULL AND place_name <> '') p
    JOIN merchant_rules r ON regexp_matches(p.place_name, r.pattern)
    GROUP BY p.place_name
)
SELECT place_name, count(*) AS row_count, CAST(sum(amount) AS BIGINT) AS total_amount,
       min(_ingest_dt) AS first_ingest_dt
FROM einvoices
WHERE place_name IS NOT NULL AND place_name <> ''
  AND place_name NOT IN (SELECT place_name FROM winners)
GROUP BY place_name
