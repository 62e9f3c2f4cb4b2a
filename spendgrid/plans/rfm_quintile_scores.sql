WITH w AS (
    SELECT gid, CAST(DATE '2025-12-31' - max(transaction_date) AS INTEGER) AS recency,
           count(transaction_id) AS frequency, CAST(sum(transaction_amount) AS BIGINT) AS monetary
    FROM txn_fact WHERE transaction_date BETWEEN DATE '2025-12-31' - 364 AND DATE '2025-12-31'
    GROUP BY gid
),
n AS (SELECT count(*) AS n FROM w)
SELECT gid, recency, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency DESC) - 1) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / n.n) AS INTEGER) AS m_score
FROM w, n
