WITH a AS (
    SELECT DISTINCT merchant_name, gid, CAST(date_trunc('month', transaction_date) AS DATE) AS m FROM txn_fact
    WHERE transaction_date IS NOT NULL AND merchant_name IS NOT NULL
),
firsts AS (SELECT merchant_name, gid, min(m) AS first_m FROM a GROUP BY merchant_name, gid),
months AS (
    SELECT merchant_name, CAST(unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS m
    FROM a GROUP BY merchant_name
),
counts AS (
    SELECT s.merchant_name, s.m,
           (SELECT count(*) FROM a WHERE a.merchant_name = s.merchant_name AND a.m = s.m) AS active,
           (SELECT count(*) FROM firsts f WHERE f.merchant_name = s.merchant_name AND f.first_m = s.m) AS new,
           (SELECT count(*) FROM a x JOIN a y ON x.gid IS NOT DISTINCT FROM y.gid AND x.merchant_name = y.merchant_name
                 AND y.m = CAST(x.m - INTERVAL 1 MONTH AS DATE)
             WHERE x.merchant_name = s.merchant_name AND x.m = s.m) AS retained,
           (SELECT count(*) FROM a y WHERE y.merchant_name = s.merchant_name
                 AND y.m = CAST(s.m - INTERVAL 1 MONTH AS DATE)
                 AND NOT EXISTS (SELECT 1 FROM a x WHERE x.merchant_name = y.merchant_name
                                 AND x.gid IS NOT DISTINCT FROM y.gid AND x.m = s.m)) AS lapsed
    FROM months s
)
SELECT m AS transaction_month, merchant_name, active, new, retained, active - new - retained AS returning, lapsed
FROM counts
