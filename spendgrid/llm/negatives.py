"""Hard negatives: for an anchor and a positive, rows of other labels that score somewhat less.

Scores are inner products of embeddings rounded to integers. The best rows are found by Fagin's
threshold algorithm: every dimension has its list of candidates sorted by value, and an anchor reads
each list from the end that its own sign prefers. Rows are scored in full when any list first shows
them. What the lists show next bounds all rows not seen yet; once that bound is below the worst
score kept in each window of scores, the search ends.

Anchors and candidates are cut into blocks, and each pair of blocks is searched by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.llm.whitening import as_integers, usable
from spendgrid.session import materialize

#: Candidates and anchors that one task holds, and anchors that are scored at a time.
BLOCK_ROWS = 8_192
BLOCK_ANCHORS = 4_096
SCORED_ANCHORS = 256
#: Entries read from each end of every list at first; each later turn reads twice as many.
FIRST_READ = 16
_ANY = 2**62


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, by floating point where that is exact."""
    top = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if top < 2**53 else a @ b.T


class SortedLists:
    """Candidates with a sorted list for each dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, anchors: np.ndarray, own_ids: np.ndarray, other_than: np.ndarray | None, low: np.ndarray,
             high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best candidates of every window, as (window, candidate, score).

        ``low`` and ``high`` hold the windows of scores of each anchor (row), numbered row by row.
        An anchor's own id never counts, nor do candidates of the label in ``other_than``."""
        width, rows = low.shape[1], len(self.ids)
        least = low.copy()  # the score to reach in each window
        window = candidate = score = np.empty(0, np.int64)
        seen = np.zeros(rows, bool)
        searching, depth, step = np.arange(len(anchors)), 0, FIRST_READ
        while len(searching) and depth < rows:
            end = min(rows, depth + step)
            # Anchors of either sign share the reads, so both ends of the lists are read.
            shown = np.unique(np.concatenate((self.order[depth:end].ravel(), self.order[rows - end:rows - depth].ravel())))
            shown = shown[~seen[shown]]
            seen[shown] = True
            scores = _products(anchors[searching], self.vectors[shown])
            allowed = self.ids[shown] != own_ids[searching, None]
            if other_than is not None:
                allowed &= self.labels[shown] != other_than[searching, None]
            for w in range(width):
                row, at = np.nonzero(allowed & (scores <= high[searching, w, None]) & (scores >= least[searching, w, None]))
                window = np.concatenate((window, searching[row] * width + w))
                candidate = np.concatenate((candidate, shown[at]))
                score = np.concatenate((score, scores[row, at]))
            order = np.lexsort((self.ids[candidate], -score, window))
            window, candidate, score = window[order], candidate[order], score[order]
            place = np.arange(len(window)) - np.searchsorted(window, window)
            last = place == k - 1
            least.ravel()[window[last]] = score[last]
            window, candidate, score = window[place < k], candidate[place < k], score[place < k]
            ahead = anchors[searching]
            bound = (_products(np.maximum(ahead, 0), self.values[[rows - end]])
                     + _products(np.minimum(ahead, 0), self.values[[end - 1]]))
            searching = searching[(bound >= least[searching]).any(axis=1)]
            depth, step = end, 2 * step
        return window, candidate, score


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.int64)


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best rows of each anchor's own label in one block."""
    found = []
    of_label = rows.groupby("label").indices
    for label, part in anchors.groupby("label"):
        if label in of_label:
            same = rows.iloc[of_label[label]]
            lists = SortedLists(_stack(same["x"]), same["vec_id"].to_numpy(), same["label"].to_numpy())
            for start in range(0, len(part), SCORED_ANCHORS):
                some = part.iloc[start:start + SCORED_ANCHORS]
                ids, free = some["vec_id"].to_numpy(), np.full((len(some), 1), _ANY)
                window, candidate, score = lists.best(_stack(some["x"]), ids, None, -free, free, k)
                found.append(pd.DataFrame({"anchor_id": ids[window], "positive_id": lists.ids[candidate], "positive_score": score}))
    return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, percent: tuple[int, int]) -> pd.DataFrame:
    """The best rows of other labels in one block for each anchor and positive."""
    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    if not len(anchors) or not len(rows):
        return pd.DataFrame(columns=columns)
    lists = SortedLists(_stack(rows["x"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy())
    found = []
    for start in range(0, len(anchors), SCORED_ANCHORS):
        some = anchors.iloc[start:start + SCORED_ANCHORS]
        width = some["positive_ids"].map(len).max()
        # Anchors with fewer positives get windows that no score can reach.
        positives = np.stack([np.pad(p, (0, width - len(p)), constant_values=-1) for p in some["positive_scores"]])
        low, high = -(-percent[0] * positives // 100), percent[1] * positives // 100
        closed = (np.arange(width) >= some["positive_ids"].map(len).to_numpy()[:, None]) | (low > high)
        low[closed], high[closed] = _ANY, -_ANY
        ids = some["vec_id"].to_numpy()
        window, candidate, score = lists.best(_stack(some["x"]), ids, some["label"].to_numpy(), low, high, k)
        anchor, at = window // width, window % width
        names = some["positive_ids"].to_list()
        found.append(pd.DataFrame({
            "anchor_id": ids[anchor], "positive_id": [names[a][i] for a, i in zip(anchor, at)],
            "positive_score": positives[anchor, at], "negative_id": lists.ids[candidate], "negative_score": score}))
    return pd.concat(found)[columns]


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """For each row that ``anchors`` selects and each of its best rows of the same label, the best
    rows of other labels whose score is within ``percent`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.
    Higher scores come first, and the smaller id breaks ties. Rows take no part if the id, label,
    vector or any entry is null or an entry is not finite. Of rows with the same id the one with the
    smallest label and vector counts. All vectors must have the same length.
    """
    given = embeddings.where(usable(vector)).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        F.col(label).cast("long").alias("label"), as_integers(vector).alias("x")).where("vec_id is not null and label is not null")
    rows = materialize(given.groupBy("vec_id").agg(F.min(F.struct("label", "x", "is_anchor")).alias("r"))
                       .select("vec_id", "r.*"), "labelled_vectors")
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    blocks, anchor_blocks = counts["rows"] // BLOCK_ROWS + 1, counts["anchors"] // BLOCK_ANCHORS + 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, beside every block of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))).groupBy("anchor_block", "block"))

    def searched(queries: DataFrame, search, schema: str) -> DataFrame:
        candidates = dealt(rows.drop("is_anchor"), "block", blocks, "anchor_block", anchor_blocks)
        return (dealt(queries, "anchor_block", anchor_blocks, "block", blocks).cogroup(candidates)
                .applyInPandas(search, schema))

    def first(found: DataFrame, keys: list[str], kind: str, k: int) -> DataFrame:
        by_score = Window.partitionBy(*keys).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)

    chosen = rows.where("is_anchor").drop("is_anchor")
    near = first(searched(chosen, lambda a, r: _positives(a, r, positives),
                          "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive", positives)
    # At most ``positives`` rows for each anchor.
    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    with_positives = materialize(chosen.join(listed, "vec_id").select(
        "vec_id", "label", "x", F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores")),
        "anchors")
    found = searched(with_positives, lambda a, r: _negatives(a, r, negatives, percent),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
