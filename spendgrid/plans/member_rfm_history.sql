WITH ends AS (
    SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
    FROM (SELECT unnest(generate_series((SELECT date_trunc('month', min(transaction_date)) FROM txn_fact),
                                        TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m)
),
w AS (
    SELECT gid, month_end, CAST(month_end - max(transaction_date) AS INTEGER) AS recency,
           count(transaction_id) AS frequency, CAST(sum(transaction_amount) AS BIGINT) AS monetary
    FROM txn_fact JOIN ends ON transaction_date BETWEEN month_end - 364 AND month_end
    GROUP BY gid, month_end
)
SELECT gid, month_end, recency, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (PARTITION BY month_end ORDER BY recency DESC) - 1) // n AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (PARTITION BY month_end ORDER BY frequency) - 1) // n AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (PARTITION BY month_end ORDER BY monetary) - 1) // n AS INTEGER) AS m_score
FROM (SELECT *, count(*) OVER (PARTITION BY month_end) AS n FROM w)
