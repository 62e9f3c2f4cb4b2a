WITH proposed AS (
    SELECT * EXCLUDE (valid_from) FROM merchant_rule_versions
    WHERE valid_from = (SELECT max(valid_from) FROM merchant_rule_versions)
),
sets AS (SELECT 'old' AS side, * FROM merchant_rules UNION ALL BY NAME SELECT 'new' AS side, * FROM proposed),
dim AS (
    SELECT side, name, arg_min(affiliation_type, priority) AS a, arg_min(merchant_category, priority) AS c
    FROM sets WHERE name <> '其他' GROUP BY side, name
),
places AS (
    SELECT side, place_name, arg_min(name, priority) AS name
    FROM (SELECT DISTINCT place_name FROM txn_fact WHERE place_name <> '') JOIN sets ON regexp_matches(place_name, pattern)
    GROUP BY side, place_name
),
named AS (SELECT side, place_name, name, a, c FROM places JOIN dim USING (side, name)),
f AS (
    SELECT *, affiliation_type = '集團內' AND merchant_name NOT IN (
               SELECT name FROM dim WHERE side = 'old' AND a = '集團內') AS overridden
    FROM txn_fact WHERE NOT coalesce(place_name = 'SunriseMart' AND merchant_name = 'SunriseMart', false)
),
labelled AS (
    SELECT gid, transaction_amount,
           coalesce(o.name, '其他') AS old_name, coalesce(o.c, '其他') AS old_category,
           CASE WHEN overridden THEN '集團內' ELSE coalesce(o.a, '集團外') END AS old_affiliation,
           coalesce(n.name, '其他') AS new_name, coalesce(n.c, '其他') AS new_category,
           CASE WHEN overridden THEN '集團內' ELSE coalesce(n.a, '集團外') END AS new_affiliation
    FROM f LEFT JOIN named o ON o.side = 'old' AND o.place_name = f.place_name
    LEFT JOIN named n ON n.side = 'new' AND n.place_name = f.place_name
)
SELECT old_name, old_category, old_affiliation, new_name, new_category, new_affiliation,
       count(*) AS row_count, count(DISTINCT gid) AS members, CAST(coalesce(sum(transaction_amount), 0) AS BIGINT) AS amount
FROM labelled
WHERE (old_name, old_category, old_affiliation) <> (new_name, new_category, new_affiliation)
GROUP BY GROUPING SETS ((old_name, old_category, old_affiliation, new_name, new_category, new_affiliation), ())
