"""Batch readers of the source tables stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendgrid.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Snapshot of one source table with its declared schema.

    Column selection and filters applied later are pushed into the Parquet scan by Catalyst,
    so callers never need to project early by hand.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Sources:
    """The source tables of one folder, read lazily on access."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def invoices(self) -> DataFrame:
        return self.table("einvoices")

    @property
    def till(self) -> DataFrame:
        return self.table("till_receipts")

    @property
    def group_lines(self) -> DataFrame:
        return self.table("group_invoice_lines")

    @property
    def rules(self) -> DataFrame:
        return self.table("merchant_rules")

    @property
    def rule_versions(self) -> DataFrame:
        return self.table("merchant_rule_versions")

    @property
    def fact(self) -> DataFrame:
        return self.table("txn_fact")
