WITH a AS (
    SELECT DISTINCT gid, CAST(date_trunc('month', transaction_date) AS DATE) AS m FROM txn_fact WHERE transaction_date IS NOT NULL
),
firsts AS (SELECT gid, min(m) AS first_m FROM a GROUP BY gid),
months AS (
    SELECT CAST(unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS m
    FROM a HAVING count(*) > 0
),
counts AS (
    SELECT months.m,
           (SELECT count(*) FROM a WHERE a.m = months.m) AS active,
           (SELECT count(*) FROM firsts f WHERE f.first_m = months.m) AS new,
           (SELECT count(*) FROM a x JOIN a y ON x.gid IS NOT DISTINCT FROM y.gid
                 AND y.m = CAST(x.m - INTERVAL 1 MONTH AS DATE) WHERE x.m = months.m) AS retained,
           (SELECT count(*) FROM a y WHERE y.m = CAST(months.m - INTERVAL 1 MONTH AS DATE)
                 AND NOT EXISTS (SELECT 1 FROM a x WHERE x.gid IS NOT DISTINCT FROM y.gid AND x.m = months.m)) AS lapsed
    FROM months
)
SELECT m AS transaction_month, active, new, retained, active - new - retained AS returning, lapsed
FROM counts
