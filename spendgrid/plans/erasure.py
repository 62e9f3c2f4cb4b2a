"""Erasure of members from the source tables, the fact and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendgrid.functions.columns import member_key
from spendgrid.operators.erasure import without_members, without_their_lines
from spendgrid.plans import marts
from spendgrid.plans.fact_store import FactStore
from spendgrid.plans.params import DEFAULT_AS_OF, DEFAULT_RUN_TS, ERASED_MEMBERS
from spendgrid.session import work_dir
from spendgrid.sources.tables import table_path

#: Column that holds the member id, by table.
MEMBER_COLUMNS = {"till_receipts": "mid", "einvoices": "gid", "txn_fact": "gid"}


def erase_members(spark: SparkSession, source_dir: str, gids: tuple[str, ...] = ERASED_MEMBERS,
                  target: str | None = None, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Write the feeds, the fact and the marts without the rows of some members.

    An id counts whatever its case and the white space around it. ``target`` (a new working folder by
    default) gets the four tables with all their columns, named as in the source folder, so that jobs
    can go on from there; ``marts`` refreshed from the remaining fact; and ``fact_store``, an empty
    store that never takes these members in, also when the old feeds are ingested again.

    Returns the rows before, erased and left per table.
    """
    root = target or work_dir(spark, "erased")
    given = {name: spark.read.parquet(table_path(source_dir, name)) for name in (*MEMBER_COLUMNS, "group_invoice_lines")}
    members = spark.createDataFrame([(g,) for g in gids], "gid string").select(member_key("gid").alias("member"))
    left = {name: without_members(given[name], column, members) for name, column in MEMBER_COLUMNS.items()}
    left["group_invoice_lines"] = without_their_lines(
        given["group_invoice_lines"], given["einvoices"], given["txn_fact"], members)
    counts = []
    for name, rows in left.items():
        rows.write.mode("overwrite").parquet(table_path(root, name))
        before, after = given[name].count(), spark.read.parquet(table_path(root, name)).count()
        counts.append((name, before, before - after, after))
    FactStore(spark, f"{root}/fact_store").exclude_members(list(gids))
    marts.refresh_marts(spark, spark.read.parquet(table_path(root, "txn_fact")), f"{root}/marts", as_of, run_ts)
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, erased_rows bigint, rows_left bigint")
