"""One id for members whose ids are written in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.columns import member_id_valid, member_key, positive_amount, trimmed
from spendgrid.sources.schemas import FACT_KEY


def member_ids(given: DataFrame) -> DataFrame:
    """The repaired id (``gid``) of every distinct ``spelling`` in the column ``gid`` of ``given``.

    White space at either end goes; ids that then differ only in the case of A-Z become one, written as
    most rows write it (ties: the least in binary order). Counting first keeps a member with a large
    share of the rows to one row per task.
    """
    counted = given.where("gid is not null").groupBy(F.col("gid").alias("spelling")).agg(F.count("*").alias("_rows"))
    chosen = (counted.groupBy(trimmed("spelling").alias("_written")).agg(F.sum("_rows").alias("_rows"))
              .groupBy(member_key("_written").alias("_key"))
              .agg(F.min(F.struct(-F.col("_rows"), "_written"))["_written"].alias("gid")))
    return counted.select("spelling", member_key("spelling").alias("_key")).join(chosen, "_key").select("spelling", "gid")


def with_member_ids(rows: DataFrame, ids: DataFrame, given: str = "_given") -> DataFrame:
    """``rows`` with the repaired ``gid``; the id as it was moves to the column ``given``.

    Only ids that change are joined, which are few beside the rows.
    """
    changes = ids.where("spelling <> gid").select(F.col("spelling").alias("_spelling"), F.col("gid").alias("_repaired"))
    joined = rows.join(changes, F.col("gid") == F.col("_spelling"), "left").withColumn(given, F.col("gid"))
    return joined.withColumn("gid", F.coalesce("_repaired", "gid")).drop("_spelling", "_repaired")


def recovered() -> Column:
    """A feed row that passes the quality gate only with its repaired id."""
    return positive_amount("transaction_amount") & member_id_valid("gid") & ~member_id_valid("_given")


def id_report(ids: DataFrame, feeds: DataFrame, fact: DataFrame, resolved: DataFrame) -> DataFrame:
    """Members written in several ways, with their transactions before and after the repair.

    ``feeds`` and ``fact`` are rows as ``with_member_ids`` gives them, ``resolved`` is the new fact. A fact has
    one row per key, so the transactions before are the distinct keys under the ids as given.
    """
    members = (ids.groupBy("gid").agg(F.sort_array(F.collect_set("spelling")).alias("spellings"),
                                      F.max(F.col("spelling") != F.col("gid")).alias("_varies"))
               .where(F.col("_varies") & member_id_valid("gid")).drop("_varies"))
    accepted = feeds.where(positive_amount("transaction_amount") & member_id_valid("_given"))
    keys = ["gid", "_given", *[c for c in FACT_KEY if c != "gid"]]
    before = accepted.select(keys).unionByName(fact.select(keys)).distinct()

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("gid").agg(F.count("*").alias(name))

    out = members
    columns = {"recovered_rows": feeds.where(recovered()), "transactions_before": before, "transactions_after": resolved}
    for name, rows in columns.items():
        out = out.join(counts(rows, name), "gid", "left")
    return out.select("gid", "spellings", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in columns])
