"""Member scoring over a trailing year: quintile scores and k-means segments."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.operators.rfm import as_date

# Number of value buckets used to locate exact order statistics.
ORDER_STAT_BUCKETS = 256


def trailing_year_rfm(fact: DataFrame, as_of: dt.date | str | Column, days: int = 365) -> DataFrame:
    """Per member over ``days`` days ending at ``as_of``: recency, frequency and monetary."""
    end = as_date(as_of)
    window = fact.where(F.col("transaction_date").between(F.date_sub(end, days - 1), end))
    return window.groupBy("gid").agg(
        F.datediff(end, F.max("transaction_date")).cast("int").alias("recency"),
        F.count("transaction_id").cast("long").alias("frequency"),
        F.sum(F.col("transaction_amount").cast("long")).alias("monetary"),
    )


def kth_smallest(values: DataFrame, column: str, ranks: list[int],
                 buckets: int = ORDER_STAT_BUCKETS) -> dict[int, object]:
    """Exact k-th smallest non-null values (1-based ranks) of one column.

    Rows are first counted per distinct value. Approximate quantiles of the distinct values
    give bucket boundaries, per-bucket totals locate each rank's bucket, and one window over
    only those buckets resolves the exact values. Only the boundaries and bucket totals,
    bounded by ``buckets``, reach the driver; no task sees more than one bucket's values.
    """
    from pyspark.ml.feature import Bucketizer

    hist = (values.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_v", F.col(column).cast("double"))
            .persist())
    try:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(hist.approxQuantile("_v", probs, 1.0 / (4 * buckets))))
        splits = [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]
        if len(splits) < 3:
            splits = [-math.inf, 0.0, math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(hist) \
            .withColumn("_b", F.col("_b").cast("int"))
        totals = sorted((r["_b"], r["n"]) for r in
                        bucketed.groupBy("_b").agg(F.sum("_n").alias("n")).collect())
        targets: dict[int, tuple[int, int]] = {}
        for k in ranks:
            seen = 0
            for b, n in totals:
                if seen + n >= k:
                    targets[k] = (b, k - seen)
                    break
                seen += n
        if not targets:
            return {}
        needed = sorted({b for b, _ in targets.values()})
        w = Window.partitionBy("_b").orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
        cum = bucketed.where(F.col("_b").isin(*needed)).withColumn("_cum", F.sum("_n").over(w))
        row = cum.agg(*[
            F.min(F.when((F.col("_b") == b) & (F.col("_cum") >= r), F.col(column))).alias(f"k{k}")
            for k, (b, r) in targets.items()]).first()
        return {k: row[f"k{k}"] for k in targets}
    finally:
        hist.unpersist()


def quintile_scores(members: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary 1 to 5 against all members.

    A member's score on a metric is 1 + floor(5 W / N), W the members strictly worse on it
    (larger recency, smaller frequency or monetary). Because W only grows with the value,
    the score changes at four values: the k-th smallest values for k = ceil(sN/5), s = 1..4.
    Those thresholds are found exactly (``kth_smallest``) and applied as literals, so scoring
    is a narrow projection with no global sort.
    """
    n = members.count()
    if n == 0:
        return members.select("gid", "recency", "frequency", "monetary",
                              *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")])
    ks = [math.ceil(s * n / 5) for s in range(1, 5)]

    def higher_better(column: str) -> Column:
        th = kth_smallest(members, column, ks)
        return 1 + sum((F.col(column) > F.lit(th[k])).cast("int") for k in ks)

    def lower_better(column: str) -> Column:
        ranks = [n - k + 1 for k in ks]
        th = kth_smallest(members, column, ranks)
        return 1 + sum((F.col(column) < F.lit(th[r])).cast("int") for r in ranks)

    return members.select(
        "gid", "recency", "frequency", "monetary",
        lower_better("recency").cast("int").alias("r_score"),
        higher_better("frequency").cast("int").alias("f_score"),
        higher_better("monetary").cast("int").alias("m_score"),
    )


def _kmeans_features(members: DataFrame) -> DataFrame:
    return members.where(F.col("recency").isNotNull()).withColumns({
        "_r": F.col("recency").cast("double"),
        "_f": F.log1p(F.greatest(F.col("frequency"), F.lit(0)).cast("double")),
        "_m": F.log1p(F.greatest(F.coalesce(F.col("monetary"), F.lit(0)), F.lit(0)).cast("double")),
    })


def fit_kmeans(members: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40):
    """Fit scaler and k-means on standardised recency, log frequency and log monetary value.

    Frequency and monetary value are heavy-tailed, so they enter as log1p before scaling;
    without it a few very large members would own whole clusters.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment"),
    ])
    return pipeline.fit(_kmeans_features(members))


def kmeans_segments(members: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40,
                    model=None) -> DataFrame:
    """Each member with the spending segment (cluster) it is closest to."""
    model = model or fit_kmeans(members, k, seed, max_iter)
    return model.transform(_kmeans_features(members)).select(
        "gid", "recency", "frequency", "monetary", F.col("segment").cast("int").alias("segment"),
    )
