"""Rows that belong to members who asked for erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.columns import member_key


def without_members(rows: DataFrame, gid: str, members: DataFrame) -> DataFrame:
    """``rows`` whose ``gid`` is no spelling of a member in ``members`` (column ``member``, as
    ``member_key`` gives it). Rows without an id stay."""
    return rows.join(members, member_key(gid) == F.col("member"), "left_anti")


def of_members(rows: DataFrame, gid: str, members: DataFrame) -> DataFrame:
    """``rows`` whose ``gid`` is a spelling of a member in ``members``."""
    return rows.join(members, member_key(gid) == F.col("member"), "left_semi")


def without_their_lines(lines: DataFrame, invoices: DataFrame, fact: DataFrame, members: DataFrame) -> DataFrame:
    """In-group detail ``lines`` of no invoice that ``members`` have in the invoice feed or the fact."""
    numbers = (of_members(invoices, "gid", members).select(F.col("invoice_number").alias("_number"))
               .unionByName(of_members(fact, "gid", members).select(F.col("transaction_id").alias("_number")))
               .distinct())
    return lines.join(numbers, F.col("invoice_number") == F.col("_number"), "left_anti")
