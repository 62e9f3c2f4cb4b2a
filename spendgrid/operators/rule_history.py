"""Merchant labels under dated rule sets: relabelling history, and the effect of a rule change.

Every published state of the rules is a whole rule set with the first day it is in force. Like the
current rules they are configuration: small, collected once, and applied as expressions.

Receipts of the group's own chain keep their labels. So do rows that a listing has put in the group:
their stored affiliation is in-group though their merchant's is not.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.columns import utc_date
from spendgrid.functions.rules import LABELS, RuleBook
from spendgrid.labels import IN_GROUP, TILL_CHAIN

#: Labels that a rule change report compares, and its names for them.
COMPARED = {"name": "merchant_name", "category": "merchant_category", "affiliation": "affiliation_type"}


@dataclass(frozen=True)
class RuleHistory:
    """Rule sets by the first day they are in force, newest first."""

    sets: tuple[tuple[dt.date, RuleBook], ...]

    @classmethod
    def from_frame(cls, versions: DataFrame) -> "RuleHistory":
        days = sorted((r[0] for r in versions.select("valid_from").distinct().collect() if r[0]), reverse=True)
        return cls(tuple((day, RuleBook.from_frame(versions.where(F.col("valid_from") == F.lit(day)))) for day in days))

    @property
    def newest(self) -> RuleBook:
        return self.sets[0][1] if self.sets else RuleBook([])

    def labels(self, place: Column, day: Column) -> Column:
        """The four labels of a place by the rule set in force on ``day``; before the first set, and
        for a null day, those of an unmatched place. Only that set's rules are searched."""
        chosen = RuleBook([]).labels(place)
        for start, book in reversed(self.sets):
            chosen = F.when(day >= F.lit(start), book.labels(place)).otherwise(chosen)
        return chosen


def is_till_row() -> Column:
    return F.coalesce((F.col("place_name") == TILL_CHAIN) & (F.col("merchant_name") == TILL_CHAIN), F.lit(False))


def is_overridden(current: RuleBook) -> Column:
    """Whether a listing put a fact row in the group: the current rules don't."""
    in_group = [name for name, (affiliation, *_) in current.attributes().items() if affiliation == IN_GROUP]
    return (F.col("affiliation_type") == IN_GROUP) & ~F.coalesce(F.col("merchant_name").isin(in_group), F.lit(False))


def relabel_by_history(fact: DataFrame, history: RuleHistory, current: RuleBook) -> DataFrame:
    """``fact`` with the labels that each row's place had on the UTC day when the row arrived.

    A projection: no row is shuffled, added or dropped, and each is searched by one rule set.
    """
    labelled = fact.withColumn("_new", F.when(~is_till_row(), history.labels(F.col("place_name"), utc_date("_ingest_dt"))))
    renewed = {c: F.coalesce(F.col("_new")[c], F.col(c)) for c in LABELS}
    renewed["affiliation_type"] = F.when(is_overridden(current), F.lit(IN_GROUP)).otherwise(renewed["affiliation_type"])
    return labelled.select(*[renewed.get(c, F.col(c)).alias(c) for c in fact.columns])


def changed_places(fact: DataFrame, current: RuleBook, proposed: RuleBook) -> DataFrame:
    """Places that two rule sets label differently, with old and new labels. Every rule is searched
    once per distinct name of the fact."""
    places = fact.groupBy("place_name").agg(F.count(F.lit(1)).alias("_rows"))
    both = F.array(*[F.struct(*[book.labels(F.col("place_name"))[label].alias(name) for name, label in COMPARED.items()])
                     for book in (current, proposed)])
    # Exploding one value keeps the filter on the labels from computing them again.
    return (places.select("place_name", F.explode(F.array(F.when(F.col("_rows") > 0, both))).alias("_both"))
            .where(F.col("_both")[0] != F.col("_both")[1])
            .select("place_name", *[F.col("_both")[i][name].alias(f"{side}_{name}")
                                    for i, side in enumerate(("old", "new")) for name in COMPARED]))


def rule_change_impact(fact: DataFrame, current: RuleBook, proposed: RuleBook) -> DataFrame:
    """Rows, distinct members and amount per change of labels, and one row with null labels over all
    changes, which is there even if nothing changes.

    Places that change are few and are joined to the fact by size. Members are reduced to one row
    per change before they are counted.
    """
    labels = [f"{side}_{name}" for side in ("old", "new") for name in COMPARED]
    rows = fact.where(~is_till_row()).withColumn("_listed", is_overridden(current)).select(
        "place_name", "gid", "transaction_amount", "_listed")
    joined = rows.join(changed_places(fact.where(~is_till_row()), current, proposed), "place_name")
    for side in ("old", "new"):
        joined = joined.withColumn(f"{side}_affiliation", F.when(F.col("_listed"), F.lit(IN_GROUP))
                                   .otherwise(F.col(f"{side}_affiliation")))
    differs = [F.col(f"old_{name}") != F.col(f"new_{name}") for name in COMPARED]
    per_member = (joined.where(differs[0] | differs[1] | differs[2]).groupBy(*labels, "gid")
                  .agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.col("transaction_amount").cast("long")).alias("_amount")))

    def figures(members: Column) -> list[Column]:
        return [F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"), members.alias("members"),
                F.coalesce(F.sum("_amount"), F.lit(0)).cast("long").alias("amount")]

    total = per_member.agg(*figures(F.count_distinct("gid"))).select(
        *[F.lit(None).cast("string").alias(c) for c in labels], "row_count", "members", "amount")
    return per_member.groupBy(*labels).agg(*figures(F.count("gid"))).unionByName(total)
