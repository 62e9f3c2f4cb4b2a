"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.session import materialize

#: Rows that classifiers are fitted on, about.
MAX_ROWS = 40_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text",
                    max_rows: int = MAX_ROWS) -> DataFrame:
    """Texts with their label, as (``text``, ``label`` under its own name).

    All labelled documents or, if there are more than ``max_rows``, about so many, chosen by a
    hash of the id. Rows without id or label are left out.
    """
    known = labels.select(F.col(doc_id).alias("__id"), label).dropna()
    share = max_rows / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < 1_000_000 * share)
    # The sample's size is bounded above, whatever the tables hold.
    joined = docs.select(doc_id, text).join(F.broadcast(chosen), F.col(doc_id) == F.col("__id"))
    return materialize(joined.select(F.col(text).alias("text"), label), "labelled")
