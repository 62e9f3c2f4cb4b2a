"""Whitened embeddings from exact integer cross-products.

Embeddings are rounded to integers. Each dimension, shifted to start at zero, is cut into bit
planes, and every plane is packed over the rows into machine words. The product sum of two
dimensions is then the sum, over pairs of their planes, of the set bits that they share, weighted
by the planes' places. All sums are whole numbers, so the covariance is centred without rounding
and doesn't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.session import materialize

#: Rows whose bit planes are held at a time.
BLOCK_ROWS = 16_384
_EXACT = "decimal(38,0)"


def usable(vector: str) -> Column:
    """Whether a vector and all its entries are there and finite."""
    inside = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & inside, F.lit(False))


def as_integers(vector: str, scale: int = 256) -> Column:
    """The entries times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def bit_planes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest entry of each column, and the packed bit planes (column, place, word) of what
    the entries exceed it by."""
    lowest = rows.min(axis=0)
    above = (rows - lowest).astype(np.uint64).T
    places = max(1, int(above.max()).bit_length())
    planes = np.zeros((len(above), places, -(-len(rows) // 64) * 8), np.uint8)
    for place in range(places):
        packed = np.packbits((above >> np.uint64(place)).astype(np.uint8) & 1, axis=1)
        planes[:, place, :packed.shape[1]] = packed
    return lowest, planes.view(np.uint64)


def cross_products(rows: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Exact sums of the columns, and of the products of any two columns."""
    lowest, planes = bit_planes(rows)
    columns, places, _ = planes.shape
    weights = [1 << place for place in range(places)]
    above = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object) @ np.array(weights, object)
    shift = lowest.astype(object)
    products = np.zeros((columns, columns), object)
    for i in range(columns):
        for place in range(places):
            shared = np.bitwise_count(planes[i:] & planes[i, place]).sum(axis=2, dtype=np.int64)
            products[i, i:] += shared.astype(object) @ np.array(weights, object) * (1 << place)
    products = np.triu(products) + np.triu(products, 1).T
    # Back to the entries themselves: x = lowest + what it exceeds it by.
    products += np.outer(shift, above) + np.outer(above, shift) + len(rows) * np.outer(shift, shift)
    return [int(s) for s in above + len(rows) * shift], products.tolist()


@dataclass(frozen=True)
class Whitening:
    """What is learned: the number of vectors, the exact sum of each dimension, and the components
    (rows) with their share of the variance, largest first."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """The centred rows on each component, with variance 1."""
        centred = (rows * self.n - np.array(self.sums, np.int64)) / self.n
        return centred @ (self.components / np.sqrt(self.variances)[:, None]).T


def fit_whitening(vectors: DataFrame, components: int, column: str = "x") -> Whitening | None:
    """The leading components of integer vectors of one length; None if there are no vectors.

    Fewer components are given if no more of them have any variance."""

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = np.stack(batch[column].iloc[start:start + BLOCK_ROWS].to_list())
                sums, products = cross_products(rows)
                cells = [(-1, -1, len(rows))] + [(i, -1, s) for i, s in enumerate(sums)]
                cells += [(i, j, p) for i, line in enumerate(products) for j, p in enumerate(line) if i <= j]
                yield pd.DataFrame([(i, j, str(value)) for i, j, value in cells], columns=["i", "j", "value"])

    # One number for every pair of dimensions, however many rows there are.
    cells = {(r.i, r.j): int(r.total) for r in
             vectors.select(column).mapInPandas(partial_sums, "i int, j int, value string")
             .groupBy("i", "j").agg(F.sum(F.col("value").cast(_EXACT)).alias("total")).collect()}
    if not cells:
        return None
    n = cells[-1, -1]
    sums = [cells[i, -1] for i in range(sum(j == -1 for _, j in cells) - 1)]
    scatter = [[n * cells[min(i, j), max(i, j)] - a * b for j, b in enumerate(sums)] for i, a in enumerate(sums)]
    covariance = np.array([[value / n**2 for value in line] for line in scatter])
    variances, found = np.linalg.eigh(covariance)
    total = sum(scatter[i][i] for i in range(len(sums))) / n**2
    order = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * total]
    return Whitening(n, sums, variances[order], found[:, order].T, variances[order] / total if total else variances[order])


def whitened(embeddings: DataFrame, components: int = 4, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The leading whitened components of every embedding, as a row for each with ``component``
    (from 1) and ``whitened``.

    Besides the id, rows carry ``n``, the number of distinct vectors that the components are fitted
    on, ``deviation``, the exact sum over dimensions of (n * x - sum of x)^2, ``explained``, the
    component's share of all variance, and ``identity_error``, by how much the covariance of the
    whitened vectors differs from the identity at most. Vectors that are null or have entries that are
    null or not finite are left out. Repeated vectors count once for the fit and keep their rows.
    Components without variance give no rows. All vectors must have the same length.
    """
    rows = embeddings.where(usable(vector)).select(F.col(vec_id).alias("vec_id"), as_integers(vector).alias("x"))
    distinct = materialize(rows.select("x").distinct(), "distinct_vectors")
    model = fit_whitening(distinct, components)
    found = 0 if model is None else len(model.components)
    count = 0 if model is None else model.n

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_list())
        from_mean = x * model.n - np.array(model.sums, np.int64)
        return pd.DataFrame({"deviation": (from_mean**2).sum(axis=1), "whitened": list(model.whiten(x))})

    if not found:
        schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return rows.select("vec_id").where("false").join(rows.sparkSession.createDataFrame([], schema))
    pairs = [(i, j) for i in range(found) for j in range(i, found)]
    own = distinct.select(project("x")["whitened"].alias("w"))
    spread = own.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(spread, pairs))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (rows.withColumn("p", project("x"))
            .select("vec_id", F.col("p.deviation").alias("deviation"), F.posexplode("p.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))
