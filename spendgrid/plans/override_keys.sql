SELECT DISTINCT invoice_number FROM group_invoice_lines
    WHERE seq_number = '001' AND invoice_number IS NOT NULL
      AND _ingest_dt = (SELECT max(_ingest_dt) FROM einvoices)
