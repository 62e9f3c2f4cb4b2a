"""spendgrid: member spending analytics on Apache Spark.

The package turns a till feed, an e-invoice feed and a list of in-group invoices into one
current transaction fact, then derives monthly recency, frequency and monetary (RFM) figures
per member and the sales, distribution and coverage marts built on them.

Layout:

* ``sources``   declared schemas, batch and streaming readers of the source tables.
* ``functions`` column expressions (month bucket, checks, truncating division) and the
  ordered merchant rule book.
* ``operators`` DataFrame -> DataFrame building blocks: conform, classify, override, gate,
  latest-per-key, RFM, sales, statistics, activity and audit reports.
* ``plans``     runnable jobs over a folder of source tables: batch ingestion into a
  month-partitioned fact, mart refresh (full and incremental), exports and reports.
* ``streaming`` incremental ingestion with Structured Streaming and ``foreachBatch``.
"""

__version__ = "0.1.0"
