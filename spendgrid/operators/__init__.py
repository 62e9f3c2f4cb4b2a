"""DataFrame -> DataFrame building blocks of ingestion, marts and reports."""
