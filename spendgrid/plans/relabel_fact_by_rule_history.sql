WITH till AS (SELECT *, coalesce(place_name = 'SunriseMart' AND merchant_name = 'SunriseMart', false) AS is_till FROM txn_fact),
current_in_group AS (
    SELECT name FROM merchant_rules WHERE name <> '其他' GROUP BY name HAVING arg_min(affiliation_type, priority) = '集團內'
),
f AS (
    SELECT *, affiliation_type = '集團內' AND merchant_name NOT IN (SELECT name FROM current_in_group) AS overridden,
           (SELECT max(valid_from) FROM merchant_rule_versions v
            WHERE v.valid_from <= CAST(_ingest_dt AT TIME ZONE 'UTC' AS DATE)) AS in_force
    FROM till
),
winners AS (
    SELECT v.valid_from, p.place_name, arg_min(v.name, v.priority) AS name
    FROM (SELECT DISTINCT place_name FROM txn_fact WHERE place_name <> '') p
    JOIN merchant_rule_versions v ON regexp_matches(p.place_name, v.pattern)
    GROUP BY v.valid_from, p.place_name
),
dim AS (
    SELECT valid_from, name, arg_min(affiliation_type, priority) AS a, arg_min(merchant_category, priority) AS c,
           arg_min(sales_channel, priority) AS s
    FROM merchant_rule_versions WHERE name <> '其他' GROUP BY valid_from, name
)
SELECT gid,
       CASE WHEN is_till OR overridden THEN affiliation_type ELSE coalesce(d.a, '集團外') END AS affiliation_type,
       CASE WHEN is_till THEN merchant_category ELSE coalesce(d.c, '其他') END AS merchant_category,
       CASE WHEN is_till THEN merchant_name ELSE coalesce(d.name, '其他') END AS merchant_name,
       CASE WHEN is_till THEN sales_channel ELSE coalesce(d.s, '其他') END AS sales_channel,
       f.place_name, transaction_date, transaction_id, transaction_amount, _source_file, _ingest_dt
FROM f LEFT JOIN winners w ON w.valid_from = f.in_force AND w.place_name = f.place_name
LEFT JOIN dim d ON d.valid_from = f.in_force AND d.name = w.name
