"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest connected node of every linked node, as (node, component).

    ``links`` has two columns of one type, ``a`` and ``b``. Alternates two rewrites until
    nothing changes (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014):
    first each node's larger neighbours, then its smaller ones, are linked to the smallest node
    that it knows. Every pass keeps what is connected, never adds links and is written to shared
    storage, so a lost executor costs one pass at most.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = materialize(smaller.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
