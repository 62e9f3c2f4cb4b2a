"""In-group overrides: invoices listed in the group's invoice detail count as in-group.

Two scopes decide which listings apply to an invoice row:

* ``newest``: listings of the newest invoice batch only (the marker is the greatest invoice
  arrival time), applied to every invoice row with that number.
* ``same_batch``: a listing applies to invoice rows of its own arrival batch. It does not
  depend on how batches are grouped into runs, so incremental ingestion uses it.

Listing keys grow with the data, so they are never broadcast by hint: Spark's adaptive
execution switches the join to a broadcast at run time only when the measured key set is
small, and keeps a shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.labels import IN_GROUP, LISTING_LINE

NEWEST = "newest"
SAME_BATCH = "same_batch"


def latest_invoice_batch(invoices: DataFrame) -> DataFrame:
    """One row: the greatest invoice arrival time (null for an empty feed)."""
    return invoices.agg(F.max("_ingest_dt").alias("latest_ingest_dt"))


def _listings(lines: DataFrame, line_number: str = LISTING_LINE) -> DataFrame:
    return lines.where((F.col("seq_number") == line_number) & F.col("invoice_number").isNotNull())


def newest_batch_keys(lines: DataFrame, invoices: DataFrame,
                      line_number: str = LISTING_LINE) -> DataFrame:
    """Distinct invoice numbers listed in the newest invoice batch.

    The marker is a scalar subquery, so the plan stays lazy and the equality on the arrival
    time is pushed into the scan of the listing table.
    """
    marker = invoices.select(F.max("_ingest_dt")).scalar()
    return (
        _listings(lines, line_number)
        .where(F.col("_ingest_dt") == marker)
        .select("invoice_number")
        .distinct()
    )


def same_batch_keys(lines: DataFrame, line_number: str = LISTING_LINE) -> DataFrame:
    """Distinct (invoice_number, _ingest_dt) listings."""
    return _listings(lines, line_number).select("invoice_number", "_ingest_dt").distinct()


def any_batch_keys(lines: DataFrame, line_number: str = LISTING_LINE) -> DataFrame:
    """Distinct invoice numbers listed in any batch."""
    return _listings(lines, line_number).select("invoice_number").distinct()


def flag_listed(df: DataFrame, keys: DataFrame, on: dict[str, str], flag: str = "_listed") -> DataFrame:
    """Left-join distinct keys and add a boolean column telling whether the row is listed.

    ``on`` maps columns of ``df`` to columns of ``keys``. Keys must be distinct so the row
    count of ``df`` is kept.
    """
    renamed = keys.select(*[F.col(k).alias(f"_k_{k}") for k in on.values()]).withColumn(flag, F.lit(True))
    cond = None
    for left, right in on.items():
        c = df[left] == renamed[f"_k_{right}"]
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_k_{k}" for k in on.values()]).withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def apply_override(df: DataFrame, keys: DataFrame, on: dict[str, str],
                   affiliation: str = IN_GROUP) -> DataFrame:
    """Set affiliation_type to in-group on listed rows; nothing else changes."""
    flagged = flag_listed(df, keys, on)
    return flagged.withColumn(
        "affiliation_type",
        F.when(F.col("_listed"), F.lit(affiliation)).otherwise(F.col("affiliation_type")),
    ).drop("_listed")


def override_keys_for(scope: str, lines: DataFrame, invoices: DataFrame,
                      number_col: str = "invoice_number") -> tuple[DataFrame, dict[str, str]]:
    """Keys and join mapping of an override scope, for invoice rows with ``number_col``."""
    if scope == NEWEST:
        return newest_batch_keys(lines, invoices), {number_col: "invoice_number"}
    if scope == SAME_BATCH:
        return same_batch_keys(lines), {number_col: "invoice_number", "_ingest_dt": "_ingest_dt"}
    raise ValueError(f"unknown override scope {scope!r}")


def orphan_override_keys(lines: DataFrame, invoices: DataFrame,
                         line_number: str = LISTING_LINE) -> DataFrame:
    """Listings whose invoice is not in the same batch, with the invoice's first arrival."""
    listed = same_batch_keys(lines, line_number)
    present = invoices.where(F.col("invoice_number").isNotNull()) \
        .select("invoice_number", "_ingest_dt").distinct()
    first_seen = invoices.where(F.col("invoice_number").isNotNull()) \
        .groupBy("invoice_number").agg(F.min("_ingest_dt").alias("first_invoice_ingest_dt"))
    return (
        listed.join(present, ["invoice_number", "_ingest_dt"], "left_anti")
        .join(first_seen, "invoice_number", "left")
        .select(
            "invoice_number", "_ingest_dt", "first_invoice_ingest_dt",
            F.col("first_invoice_ingest_dt").isNotNull().alias("seen_elsewhere"),
        )
    )


def reapply_late_overrides(fact: DataFrame, lines: DataFrame,
                           line_number: str = LISTING_LINE) -> DataFrame:
    """Mark every fact row whose transaction id is listed in any batch as in-group."""
    return apply_override(fact, any_batch_keys(lines, line_number),
                          {"transaction_id": "invoice_number"}).select(*fact.columns)
