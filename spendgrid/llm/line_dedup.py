"""Removes passages that repeat across documents, found by overlapping windows of three lines.

Every three consecutive lines are hashed as one window. A window that occurs more than once in
the corpus stays where it occurs first (smallest document id, then place) and goes everywhere
else; a line is removed if any such later window covers it, unless the window's first occurrence
holds the line too: of five equal lines the first three stay.

Web text often has a whole paragraph on one line, so long lines are folded first, at words whose
hash is the lowest among ``FOLD`` neighbours. Folds depend on nearby words alone: a passage
folds the same way wherever it stands, and any passage of more than ``5 * FOLD`` words holds
three whole folded lines. Three folded lines can be a phrase of a few words that unrelated texts
share, so a shorter repeat than ``MIN_WORDS`` words only goes where it consists of whole lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLD = 10
WINDOW = 3
#: A repeat inside a line has at least so many words between its first and its last fold: more than
#: unrelated texts share by chance, and fewer than any passage of over ``5 * FOLD`` words has.
MIN_WORDS = 13
#: Text per group of window hashes; the number of groups follows the input.
GROUP_BYTES = 32_000_000
#: Characters that are hashed at a time.
GROUP_CHARS = 1_000_000
_FACTOR = 0x9E3779B185EBCA87
_POWERS = [np.empty(0, np.uint64), np.empty(0, np.uint64)]
_NO_ID = 2**63 - 1


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``count`` of an odd factor and of its inverse, modulo 2^64."""
    if len(_POWERS[0]) <= count:
        size = max(count + 1, 2 * GROUP_CHARS)
        for k, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def folded_lines(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines and folded lines of a UTF-8 text that ends with a line break start, and
    a 64-bit hash of each. Blank lines belong to the line before them."""
    chars = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero((chars == 32) | (chars == 10))
    starts = np.concatenate(([0], ends[:-1] + 1))
    # Sums of character times power give the hash of any stretch from two entries.
    power, inverse = _powers(len(chars))
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars + np.uint64(1)) * power[:len(chars)], out=sums[1:])

    def hashes(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (sums[end] - sums[begin]) * inverse[begin]
        return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_FACTOR)

    breaks = chars[ends] == 10
    if len(ends) >= FOLD:
        # A line break is lower than any word, so no fold depends on what is beyond its line.
        keyed = np.where(breaks, 0, (hashes(starts, ends) >> np.uint64(34)).astype(np.int64) + 1) << 32
        keyed += np.arange(len(ends))
        lowest, width = keyed, 1
        while width < FOLD:
            step = min(width, FOLD - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        breaks[lowest & (2**32 - 1)] = True
    last = np.flatnonzero(breaks)
    begin, end = starts[np.concatenate(([0], last[:-1] + 1))], ends[last]
    full = end > begin
    return begin[full], hashes(begin[full], end[full])


def window_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash for every three consecutive lines of each text, with the number of the text
    and of the first line. Texts of fewer lines have none."""
    data = [(t or "").encode() + b"\n" for t in texts]
    begin, each = folded_lines(b"".join(data))
    text_ends = np.cumsum([len(d) for d in data])
    owner = np.searchsorted(text_ends, begin, side="right")
    line = np.arange(len(owner)) - np.searchsorted(owner, owner)
    whole = np.flatnonzero(owner[:-WINDOW + 1] == owner[WINDOW - 1:]) if len(owner) >= WINDOW else np.empty(0, np.int64)
    windows = sum(each[whole + i] * np.uint64(pow(_FACTOR, i + 2, 2**64)) for i in range(WINDOW))
    return windows, owner[whole], line[whole]


def passage_windows(text: str, windows: list[int]) -> list[int]:
    """Those of the repeated ``windows`` that belong to a passage worth removing: a run of
    windows with enough words, or else the whole lines of a run."""
    data = text.encode() + b"\n"
    bounds = [0, *folded_lines(data)[0][1:].tolist(), len(data)]
    kept: list[int] = []
    runs = np.split(np.asarray(windows), np.flatnonzero(np.diff(windows) > 1) + 1)
    for first, end in ((int(run[0]), int(run[-1]) + WINDOW) for run in runs if len(run)):
        if len(data[bounds[first]:bounds[end]].split()) < MIN_WORDS:
            breaks = [i for i in range(first, end + 1) if i == 0 or data[bounds[i] - 1] == 10]
            first, end = (breaks[0], breaks[-1]) if breaks else (0, 0)
        kept.extend(range(first, end - WINDOW + 1))
    return kept


def without_windows(text: str, windows: list[int], kept_lines: dict[int, int] | None = None) -> str:
    """``text`` without the lines that the windows starting at these lines cover. ``kept_lines``
    tells how many lines at the start of a window stay (by default none)."""
    data = text.encode() + b"\n"
    bounds = [0, *folded_lines(data)[0][1:].tolist(), len(data)]
    covered = {line for start in windows for line in range(start + (kept_lines or {}).get(start, 0), start + WINDOW)}
    kept = b"".join(data[a:b] for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if i not in covered).decode()
    return kept.rstrip() if len(bounds) - 2 in covered else kept[:-1]


def _later(found: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The first occurrence of each window, and all others. Rows repeated with the same id and
    text are one occurrence. The others have their place times ``WINDOW`` plus the number of their
    lines that the first occurrence holds as well."""
    found = found.drop_duplicates().sort_values(["window", "id", "text_hash", "at"])
    later = found.duplicated("window").to_numpy()
    first = np.maximum.accumulate(np.where(later, 0, np.arange(len(found))))
    text, at = found[["id", "text_hash"]].to_numpy(), found["at"].to_numpy()
    shared = np.where((text == text[first]).all(axis=1), np.maximum(0, at[first] + WINDOW - at), 0)
    return found[~later], found.assign(at=(at * WINDOW + shared).astype(np.int32))[later]


def repeated_windows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Windows to remove, as (id, text_hash, at): all but the first occurrence of each, with the
    places that ``_later`` gives.

    Within a stretch of documents everything but a window's first occurrence is settled at once,
    so a window that stands in every document still sends one row per batch to its group.
    """
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    columns = "group long, settled boolean, window array<long>, id array<long>, text_hash array<long>, at array<int>"

    def packed(rows: pd.DataFrame, group: np.ndarray, settled: bool) -> pd.DataFrame:
        rows = rows.sort_index()
        parts = rows.groupby(group[rows.index] if len(rows) else [])
        return pd.DataFrame([{"group": g, "settled": settled, **{c: p[c].to_numpy() for c in rows}} for g, p in parts],
                            columns=["group", "settled", "window", "id", "text_hash", "at"])

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = batch["text"].str.len().fillna(0).to_numpy().cumsum() // GROUP_CHARS
            for _, part in batch.groupby(length):
                window, row, at = window_hashes(part["text"].tolist())
                if len(window):
                    found = pd.DataFrame({
                        "window": window.view(np.int64), "id": part["id"].to_numpy()[row],
                        "text_hash": part["text_hash"].to_numpy()[row], "at": at.astype(np.int32)})
                    first, later = _later(found)
                    yield packed(first, (window % np.uint64(groups)).astype(np.int64), False)
                    yield packed(later, found["id"].to_numpy() % groups, True)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        flat = {flag: pd.DataFrame({c: np.concatenate(list(part[c])) for c in ("window", "id", "text_hash", "at")})
                for flag, part in rows.groupby("settled")}
        later = [_later(flat[False])[1]] if False in flat else []
        return pd.concat([*later, *([flat[True]] if True in flat else [])])[["id", "text_hash", "at"]]

    keyed = docs.select(_id(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return (keyed.mapInPandas(locate, columns).groupBy("group")
            .applyInPandas(settle, "id long, text_hash long, at int"))


def _id(doc_id: str) -> F.Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``removed_windows`` added: the
    line numbers at which a removed window starts (null: the text is unchanged).

    ``doc_id`` is an integer; documents without one come last. Every row stays, if only with an
    empty text, as for an exact copy. Null texts stay null, and texts of fewer than three folded
    lines stay as they are, as do repeats of a few words inside a line. Rows repeated with the same
    id and text keep equal texts.
    """
    windows = (repeated_windows(docs, doc_id, text).groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"))
               .agg(F.sort_array(F.collect_set("at")).alias("removed_windows")))

    @F.pandas_udf("text string, windows array<int>")
    def cut(texts: pd.Series, at: pd.Series) -> pd.DataFrame:
        found = [None if t is None else passage_windows(t, a // WINDOW) or None for t, a in zip(texts, at)]
        cleaned = [w and without_windows(t, w, dict(zip((a // WINDOW).tolist(), (a % WINDOW).tolist())))
                   for t, w, a in zip(texts, found, at)]
        return pd.DataFrame({"text": cleaned, "windows": found}, dtype=object)

    joined = docs.drop("removed_windows").join(
        windows, (_id(doc_id) == F.col("__id")) & (F.xxhash64(text) == F.col("__hash")), "left")
    repeated = F.col("removed_windows").isNotNull()
    joined = joined.withColumn("__cut", F.when(repeated, cut(F.when(repeated, F.col(text)), "removed_windows")))
    cleaned = F.when(F.col("__cut.windows").isNotNull(), F.col("__cut.text")).otherwise(F.col(text))
    return (joined.withColumn(text, cleaned).withColumn("removed_windows", F.col("__cut.windows"))
            .drop("__id", "__hash", "__cut"))
