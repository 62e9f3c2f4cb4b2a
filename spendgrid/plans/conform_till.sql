SELECT mid AS gid, '集團內' AS affiliation_type, '超商' AS merchant_category,
           'SunriseMart' AS merchant_name, '線下' AS sales_channel, 'SunriseMart' AS place_name,
           data_date AS transaction_date, rec_no AS transaction_id,
           total_sm_of_mny AS transaction_amount, _source_file, _ingest_dt
    FROM till_receipts WHERE job_id = '23'
