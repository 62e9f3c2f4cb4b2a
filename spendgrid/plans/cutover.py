"""Rebuild the fact under a new version from catalog tables, and compare it with the live one.

The feeds are read as streams from their first row, with a checkpoint and a target table of the
version's own, so a rebuild can stop and go on, and the live fact is never written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.functions.columns import month_start
from spendgrid.plans.fact_store import BUCKET, MONTH, STORED, FactStore
from spendgrid.sources.schemas import FACT_COLUMNS, FACT_KEY
from spendgrid.streaming.incremental import conform_streams, ingest_stream

COMPARED = ["transaction_amount", "merchant_name", "merchant_category", "affiliation_type"]


@dataclass(frozen=True)
class CatalogTables:
    """Names of the source tables in the catalog."""

    till: str
    invoices: str
    group_lines: str
    rules: str
    fact: str


def version_table(tables: CatalogTables, version: int) -> str:
    """The rebuilt fact stands beside the live one, as ``<fact>_v<version>``."""
    return f"{tables.fact}_v{int(version)}"


def replay_version(spark: SparkSession, tables: CatalogTables, version: int, state_root: str) -> str:
    """Bring the fact of ``version`` up to date with the feeds; returns its table name.

    ``state_root`` holds each version's files and checkpoint. The first run of a version starts from
    an empty fact, later ones read only what the feeds have gained.
    """
    root, name = f"{state_root.rstrip('/')}/v{int(version)}", version_table(tables, version)
    store = FactStore(spark, f"{root}/fact_store")
    stream = conform_streams(spark.readStream.table(tables.till), spark.readStream.table(tables.invoices),
                             spark.table(tables.rules))
    store.recover()
    ingest_stream(spark, stream, spark.table(tables.group_lines), store, f"{root}/checkpoint", f"{root}/gate_metrics")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({MONTH}, {BUCKET}) "
              f"LOCATION '{store.table_path}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return name


def compare_by_month(live: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per month: rows and amounts of two facts, keys that only one has, and keys whose amount or
    labels differ. Both sides are stacked and grouped by key (null parts match), with no join."""
    def side(fact: DataFrame, is_live: bool) -> DataFrame:
        return fact.select(*FACT_KEY, F.struct(*COMPARED).alias("row"), F.lit(is_live).alias("live"))

    live_row, new_row = F.max(F.when(F.col("live"), F.col("row"))), F.max(F.when(~F.col("live"), F.col("row")))
    keys = (side(live, True).unionByName(side(rebuilt, False)).groupBy(*FACT_KEY)
            .agg(live_row.alias("a"), new_row.alias("b")))
    in_live, in_new = F.col("a").isNotNull(), F.col("b").isNotNull()

    def amount(row: str):
        return F.coalesce(F.sum(F.col(f"{row}.transaction_amount").cast("long")), F.lit(0))

    return keys.groupBy(month_start("transaction_date").alias(MONTH)).agg(
        F.count_if(in_live).alias("live_rows"), F.count_if(in_new).alias("rebuilt_rows"),
        F.count_if(in_live & ~in_new).alias("live_only"), F.count_if(in_new & ~in_live).alias("rebuilt_only"),
        F.count_if(in_live & in_new & ~F.col("a").eqNullSafe(F.col("b"))).alias("changed_rows"),
        amount("a").alias("live_amount"), amount("b").alias("rebuilt_amount"))


def replay_version_cutover(spark: SparkSession, tables: CatalogTables, version: int, state_root: str) -> DataFrame:
    """Replay the feeds into the fact of ``version`` and compare it with the live fact by month."""
    rebuilt = spark.table(replay_version(spark, tables, version, state_root))
    return compare_by_month(spark.table(tables.fact).select(*FACT_COLUMNS), rebuilt.select(*FACT_COLUMNS))
