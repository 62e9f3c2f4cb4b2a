WITH hits AS (
    SELECT p.place_name, r.priority, r.name
    FROM (SELECT DISTINCT place_name FROM einvoices WHERE place_name IS NOT NULL AND place_name <> '') p
    JOIN merchant_rules r ON regexp_matches(p.place_name, r.pattern)
)
SELECT place_name, list(priority ORDER BY priority) AS matched_priorities,
       list(name ORDER BY priority) AS matched_names, arg_min(name, priority) AS winner
FROM hits GROUP BY place_name HAVING count(*) >= 2
