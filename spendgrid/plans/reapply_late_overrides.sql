SELECT gid,
       CASE WHEN transaction_id IN (SELECT invoice_number FROM group_invoice_lines
                                    WHERE seq_number = '001' AND invoice_number IS NOT NULL)
            THEN '集團內' ELSE affiliation_type END AS affiliation_type,
       merchant_category, merchant_name, sales_channel, place_name, transaction_date,
       transaction_id, transaction_amount, _source_file, _ingest_dt
FROM txn_fact
