"""Incremental ingestion: each new feed batch is processed once, from a checkpoint.

The till and invoice landing folders are read as file streams with declared schemas; the
invoice stream is labelled by the rule book and the merchant dimension (a stream-static
broadcast join). In ``foreachBatch`` each micro-batch is
written once, so that its rows are labelled once for counting and merging, and then

1. passes the quality gate;
2. applies the in-group override with same-batch scope: an invoice row is in-group when the
   listing table holds its number, line 001 and the same arrival time. The listing folder is
   listed once per run, like the feed streams under the ``availableNow`` trigger, so a run
   sees the listings and feed files that had landed when it started;
3. upserts into the month-partitioned fact (only touched months are rewritten).

Rows and failures per check are counted by arrival time and stored under
``metrics/batch_id=<n>`` first; a retried micro-batch replaces its counts.

The upsert keeps, per key, the row with the greatest arrival time and breaks ties
deterministically, so the final fact depends neither on how batches are grouped into runs nor
on retries of a batch; the checkpoint makes a stopped query resume where it left off, and a
run without new files commits nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.functions.rules import RuleBook
from spendgrid.labels import IN_GROUP, TillLabels
from spendgrid.operators.conform import FEED, INVOICE_FEED, conform_invoices, conform_till
from spendgrid.operators.merchants import label_invoices, merchant_dimension
from spendgrid.operators.overrides import apply_override, same_batch_keys
from spendgrid.operators.quality import default_checks, failures_by_arrival, gate
from spendgrid.plans.fact_store import FactStore, _remove_own_dir
from spendgrid.session import COMPRESSION
from spendgrid.sources.schemas import FACT_COLUMNS, GROUP_LINES, INVOICES, TILL

GATE_COUNTS = "_ingest_dt timestamp, check_name string, checked_rows bigint, failed_rows bigint"


@dataclass(frozen=True)
class Landing:
    """Landing folders of the feeds (any layout of Parquet files below each folder)."""

    till_dir: str
    invoice_dir: str
    lines_dir: str


def _stream(spark: SparkSession, schema, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.option("recursiveFileLookup", "true").parquet(path)


def conformed_stream(spark: SparkSession, landing: Landing, rules: DataFrame,
                     labels: TillLabels = TillLabels(), max_files: int | None = None) -> DataFrame:
    """``conform_streams`` of the landing folders."""
    return conform_streams(_stream(spark, TILL, landing.till_dir, max_files),
                           _stream(spark, INVOICES, landing.invoice_dir, max_files), rules, labels)


def conform_streams(till: DataFrame, invoices: DataFrame, rules: DataFrame, labels: TillLabels = TillLabels()) -> DataFrame:
    """Union of the conformed till stream and the rule-labelled invoice stream, with a feed
    column; overrides are not applied yet."""
    book = RuleBook.from_frame(rules)
    dim = merchant_dimension(rules, book.fallback)
    return conform_till(till, labels, with_feed=True).unionByName(
        conform_invoices(label_invoices(invoices, book, dim), with_feed=True))


def apply_batch_overrides(batch: DataFrame, lines: DataFrame) -> DataFrame:
    """Same-batch in-group override of the invoice rows of one micro-batch.

    Rows that a listing can't change, those of the till and those in-group already, take no part in
    the join.
    """
    open_ = F.col(FEED).eqNullSafe(F.lit(INVOICE_FEED)) & ~F.col("affiliation_type").eqNullSafe(F.lit(IN_GROUP))
    overridden = apply_override(batch.where(open_), same_batch_keys(lines),
                                {"transaction_id": "invoice_number", "_ingest_dt": "_ingest_dt"})
    return overridden.unionByName(batch.where(~open_))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, lines: DataFrame,
                  store: FactStore, metrics_dir: str) -> None:
    conformed_dir = f"{store.path}/_conformed/{uuid.uuid4().hex}"
    batch.write.parquet(conformed_dir, compression=COMPRESSION)
    batch = spark.read.schema(batch.schema).parquet(conformed_dir)
    counts_dir = f"{metrics_dir.rstrip('/')}/batch_id={batch_id}"
    failures_by_arrival(batch).coalesce(1).write.mode("overwrite").parquet(counts_dir)
    arrivals = spark.read.schema(GATE_COUNTS).parquet(counts_dir).agg(
        F.unix_micros(F.min("_ingest_dt")).alias("first"), F.unix_micros(F.max("_ingest_dt")).alias("last")).first()
    # Listings match invoices of their own arrival time only, so older ones need not be read.
    current = lines.where(F.col("_ingest_dt").between(
        F.timestamp_micros(F.lit(arrivals["first"]).cast("long")), F.timestamp_micros(F.lit(arrivals["last"]).cast("long"))))
    store.upsert(apply_batch_overrides(gate(batch), current).select(*FACT_COLUMNS))
    _remove_own_dir(spark, conformed_dir)


def incremental_ingest(spark: SparkSession, landing: Landing, rules: DataFrame, store: FactStore,
                       checkpoint_dir: str, metrics_dir: str, labels: TillLabels = TillLabels(),
                       max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> int:
    """Process every batch landed since the last run, then stop; returns micro-batches run."""
    stream = conformed_stream(spark, landing, rules, labels, max_files_per_trigger)
    lines = spark.read.schema(GROUP_LINES).option("recursiveFileLookup", "true").parquet(landing.lines_dir)
    return ingest_stream(spark, stream, lines, store, checkpoint_dir, metrics_dir, timeout_s)


def ingest_stream(spark: SparkSession, stream: DataFrame, lines: DataFrame, store: FactStore, checkpoint_dir: str,
                  metrics_dir: str, timeout_s: float | None = None) -> int:
    """Upsert what a conformed stream holds beyond its checkpoint; returns micro-batches run."""
    query = (
        stream.writeStream
        .foreachBatch(lambda df, bid: process_batch(spark, df, bid, lines, store, metrics_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    except Exception as exc:
        raise RuntimeError(f"incremental ingestion failed: {exc}") from exc
    if timeout_s and not finished:
        query.stop()
        raise TimeoutError("incremental ingestion did not finish in time")
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def gate_metrics(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """Rows checked and failed per arrival time and check, from the counts that the stream stored."""
    return (spark.read.schema(GATE_COUNTS).parquet(metrics_dir).groupBy("_ingest_dt", "check_name")
            .agg(F.sum("checked_rows").alias("checked_rows"), F.sum("failed_rows").alias("failed_rows")))


def copy_new_rows(spark: SparkSession, landing_dir: str, schema, target_dir: str, checkpoint_dir: str,
                  timeout_s: float | None = None) -> DataFrame:
    """Append the rows of files landed since the last run to ``target_dir``; returns the target.

    A file stream with ``availableNow`` reads each landed file exactly once across runs (the
    checkpoint remembers processed files), so the target holds every landed row once.
    """
    query = (
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing_dir)
        .writeStream.format("parquet").option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    except Exception as exc:
        raise RuntimeError(f"copy of new rows failed: {exc}") from exc
    if timeout_s and not finished:
        query.stop()
        raise TimeoutError("copy of new rows did not finish in time")
    return spark.read.schema(schema).parquet(target_dir)
