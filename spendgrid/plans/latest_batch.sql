SELECT max(_ingest_dt) AS latest_ingest_dt FROM einvoices
