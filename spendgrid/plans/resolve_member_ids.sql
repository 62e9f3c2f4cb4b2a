WITH feeds AS (
    SELECT gid AS given, invoice_number AS id, invoice_date AS day, amount FROM einvoices
    UNION ALL SELECT mid, rec_no, data_date, total_sm_of_mny FROM till_receipts WHERE job_id = '23'
),
counted AS (
    SELECT given, regexp_replace(given, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS written, count(*) AS n
    FROM (SELECT given FROM feeds UNION ALL SELECT gid FROM txn_fact) WHERE given IS NOT NULL GROUP BY ALL
),
written AS (SELECT written, lower(written) AS key, sum(n) AS n FROM counted GROUP BY ALL),
chosen AS (SELECT key, first(written ORDER BY n DESC, written) AS gid FROM written GROUP BY key),
ids AS (SELECT given, gid FROM counted JOIN chosen ON lower(written) = key),
known AS (
    SELECT gid, given, id, day, length(given) IN (17, 32) AS valid_before, length(gid) IN (17, 32) AS valid_after, true AS from_feed
    FROM feeds JOIN ids USING (given) WHERE amount > 0
    UNION ALL
    SELECT ids.gid, given, transaction_id, transaction_date, true, true, false FROM txn_fact JOIN ids ON txn_fact.gid = given
),
before AS (SELECT gid, count(*) AS n FROM (SELECT DISTINCT gid, given, id, day FROM known WHERE valid_before) GROUP BY gid),
later AS (SELECT gid, count(*) AS n FROM (SELECT DISTINCT gid, id, day FROM known WHERE valid_after) GROUP BY gid),
recovered AS (SELECT gid, count(*) AS n FROM known WHERE from_feed AND valid_after AND NOT valid_before GROUP BY gid),
members AS (
    SELECT gid, list_sort(list(given)) AS spellings FROM ids WHERE length(gid) IN (17, 32)
    GROUP BY gid HAVING bool_or(given <> gid)
)
SELECT gid, spellings, coalesce(recovered.n, 0) AS recovered_rows, coalesce(before.n, 0) AS transactions_before,
       coalesce(later.n, 0) AS transactions_after
FROM members LEFT JOIN recovered USING (gid) LEFT JOIN before USING (gid) LEFT JOIN later USING (gid)
