WITH f AS (
    SELECT * FROM txn_fact
    WHERE NOT coalesce(place_name = 'SunriseMart' AND merchant_name = 'SunriseMart', false)
),
winners AS (
    SELECT p.place_name, min(r.priority) AS priority, arg_min(r.name, r.priority) AS name
    FROM (SELECT DISTINCT place_name FROM f WHERE place_name IS NOT NULL AND place_name <> '') p
    JOIN merchant_rules r ON regexp_matches(p.place_name, r.pattern)
    GROUP BY p.place_name
),
labelled AS (
    SELECT f.place_name, f.merchant_name, coalesce(w.name, '其他') AS current_name, f.transaction_amount
    FROM f LEFT JOIN winners w ON f.place_name = w.place_name
)
SELECT place_name, merchant_name, current_name, count(*) AS row_count,
       CAST(sum(transaction_amount) AS BIGINT) AS amount
FROM labelled WHERE merchant_name IS DISTINCT FROM current_name
GROUP BY place_name, merchant_name, current_name
