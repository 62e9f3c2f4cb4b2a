WITH places AS (
    SELECT place_name, count(*) AS n FROM einvoices
    WHERE place_name IS NOT NULL AND place_name <> '' GROUP BY place_name
),
hits AS (
    SELECT p.place_name, p.n, r.priority
    FROM places p JOIN merchant_rules r ON regexp_matches(p.place_name, r.pattern)
),
wins AS (
    SELECT place_name, n, min(priority) AS priority FROM hits GROUP BY place_name, n
),
matching AS (SELECT priority, sum(n) AS rows_ FROM hits GROUP BY priority),
winning AS (SELECT priority, sum(n) AS rows_, count(*) AS places FROM wins GROUP BY priority)
SELECT r.priority, r.pattern, r.name,
       CAST(coalesce(m.rows_, 0) AS BIGINT) AS matching_rows,
       CAST(coalesce(w.rows_, 0) AS BIGINT) AS winning_rows,
       CAST(coalesce(w.places, 0) AS BIGINT) AS winning_places
FROM merchant_rules r
LEFT JOIN matching m ON m.priority = r.priority
LEFT JOIN winning w ON w.priority = r.priority
