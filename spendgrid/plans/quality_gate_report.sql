SELECT 'till' AS feed, _ingest_dt, count(*) AS input_rows,
       count(*) FILTER (WHERE job_id IS DISTINCT FROM '23') AS job_filtered,
       count(*) FILTER (WHERE job_id = '23' AND NOT coalesce(total_sm_of_mny > 0, false)) AS failed_amount,
       count(*) FILTER (WHERE job_id = '23' AND NOT coalesce(length(mid) IN (17, 32), false)) AS failed_gid,
       count(*) FILTER (WHERE job_id = '23' AND coalesce(total_sm_of_mny > 0, false)
                              AND coalesce(length(mid) IN (17, 32), false)) AS passed
FROM till_receipts GROUP BY _ingest_dt
UNION ALL
SELECT 'invoice', _ingest_dt, count(*), 0,
       count(*) FILTER (WHERE NOT coalesce(amount > 0, false)),
       count(*) FILTER (WHERE NOT coalesce(length(gid) IN (17, 32), false)),
       count(*) FILTER (WHERE coalesce(amount > 0, false) AND coalesce(length(gid) IN (17, 32), false))
FROM einvoices GROUP BY _ingest_dt
