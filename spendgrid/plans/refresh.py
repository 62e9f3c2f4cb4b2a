"""Jobs that write tables: the mart refresh (full and incremental) and the monthly export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.functions.columns import month_start
from spendgrid.plans import marts
from spendgrid.plans.fact_store import _exists, _month_filter
from spendgrid.plans.params import DEFAULT_AS_OF, DEFAULT_RUN_TS
from spendgrid.session import work_dir
from spendgrid.sources.schemas import FACT_COLUMNS
from spendgrid.sources.tables import Sources

MONTH = "transaction_month"


def refresh_marts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS,
                  marts_root: str | None = None) -> DataFrame:
    """Write the two member RFM tables, then the nine marts; returns (mart, row_count)."""
    root = marts_root or work_dir(spark, "marts")
    return marts.refresh_marts(spark, Sources(spark, source_dir).fact, root, as_of, run_ts)


def refresh_marts_incremental(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              run_ts=DEFAULT_RUN_TS, marts_root: str | None = None) -> DataFrame:
    """Refresh only the months whose fact rows changed since the last refresh under
    ``marts_root`` (everything when there is no earlier refresh there)."""
    root = marts_root or work_dir(spark, "marts")
    return marts.refresh_marts_incremental(spark, Sources(spark, source_dir).fact, root, as_of, run_ts)


def export_months(spark: SparkSession, fact: DataFrame, target: str) -> DataFrame:
    """Write ``fact`` under ``target`` partitioned by month, replacing only changed months.

    A manifest of per-month fingerprints written beside the data tells which months differ
    from the previous export; unchanged months keep their files. If a month has left the fact, the
    whole export is replaced. Returns the months written, with their row counts and amounts.
    """
    rows = fact.select(*FACT_COLUMNS)
    per_month = rows.groupBy(month_start("transaction_date").alias(MONTH)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*FACT_COLUMNS).cast("decimal(38,0)")).cast("string").alias("h1"),
        F.sum(F.hash(*FACT_COLUMNS).cast("long")).alias("h2"),
        F.sum(F.col("transaction_amount").cast("long")).alias("amount"),
    ).collect()
    manifest_path = f"{target.rstrip('/')}/_manifest"
    data_path = f"{target.rstrip('/')}/data"
    before = {}
    if _exists(spark, manifest_path):
        before = {r[MONTH]: (r["rows"], r["h1"], r["h2"]) for r in spark.read.parquet(manifest_path).collect()}
    changed = [r for r in per_month if before.get(r[MONTH]) != (r["rows"], r["h1"], r["h2"])]
    vanished = before.keys() - {r[MONTH] for r in per_month}
    if vanished:
        changed = per_month
    if changed or vanished:
        dated = rows.withColumn(MONTH, month_start("transaction_date"))
        written = dated if vanished else dated.where(_month_filter([r[MONTH] for r in changed]))
        (written.hint("rebalance", MONTH)
         .write.mode("overwrite").option("partitionOverwriteMode", "static" if vanished else "dynamic")
         .partitionBy(MONTH).parquet(data_path))
    schema = "transaction_month date, rows bigint, h1 string, h2 bigint, amount bigint"
    manifest = spark.createDataFrame([(r[MONTH], r["rows"], r["h1"], r["h2"], r["amount"]) for r in per_month], schema)
    manifest.coalesce(1).write.mode("overwrite").parquet(manifest_path)
    return spark.createDataFrame(
        [(r[MONTH], r["rows"], r["amount"]) for r in changed],
        "transaction_month date, row_count bigint, amount bigint")


def export_fact_by_month(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Export the stored fact as month-partitioned folders for downstream readers."""
    return export_months(spark, Sources(spark, source_dir).fact, target or work_dir(spark, "export"))


def _mart_counts_sql() -> str:
    from spendgrid.plans import expected_sql

    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS mart, count(*) AS row_count FROM (\n{expected_sql(name)})"
        for name in marts.MART_TABLES)


# Row count of each table a refresh writes, in DuckDB SQL over the source tables.
REFRESH_MARTS_COUNTS_SQL = _mart_counts_sql()


def materialize_table(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS,
                      marts_root: str | None = None) -> DataFrame:
    """Store the member-merchant RFM figures as a month-partitioned table and read it back."""
    from spendgrid.operators.rfm import member_merchant_rfm

    store = marts.MartStore(spark, marts_root or work_dir(spark, "materialized"))
    fact = Sources(spark, source_dir).fact
    store.write("member_merchant_rfm", member_merchant_rfm(fact, as_of, run_ts), dynamic=False)
    return store.read("member_merchant_rfm")
