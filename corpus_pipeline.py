"""Turns raw documents into an ordered training corpus.

Each stage takes (session, documents, folder of the source tables) and gets what the stage before
it kept, written as Parquet and read back. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.llm import decontaminate, line_dedup, mixing, queries, simhash, toxicity
from spendgrid.session import materialize
from spendgrid.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Without documents that the classifier rejects."""
    model = queries.fit_toxicity(docs, spark.read.parquet(table_path(source_dir, "labels")))
    return (toxicity.with_toxicity(docs, model).where(F.col("toxicity") < queries.TOXIC_FROM).drop("toxicity"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Passages that repeat across documents stay in the first one only."""
    cleaned = line_dedup.remove_repeated_passages(docs).drop("removed_windows")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Without documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(source_dir, "benchmark")))


def order_for_training(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The training corpus: a row per copy taken, sorted by its ``position`` in training."""
    return mixing.in_training_order(mixing.curriculum(queries.with_size(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", order_for_training),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
