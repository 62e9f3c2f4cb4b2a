"""Finds benchmark passages in documents with a prefix-filtered join.

Every benchmark item is cut into windows of ``window`` words (a shorter item is one window). A
document contains a window only if it contains its rarest word, so documents are probed with
one prefix word per window, the one that fewest documents hold. Where the word's place leaves
no room for the rest of the window, the length and position bounds drop the candidate; the
others are compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.session import materialize

#: Benchmark windows that one pass over the documents looks for; bounds what a task holds.
BLOCK_WINDOWS = 200_000
#: A-Z lower-cased; every other ASCII character but 0-9 and a-z ends a word.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = 10) -> DataFrame:
    """Distinct windows of all items, as ``words`` (array) and ``items`` (ids, as strings)."""
    @F.pandas_udf("array<array<string>>")
    def windows(texts: pd.Series) -> pd.Series:
        out = []
        for words in map(words_of, texts):
            size = min(window, len(words))
            cuts = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else ()
            out.append([[w.decode() for w in cut] for cut in sorted(cuts)])
        return pd.Series(out)

    return (benchmark.select(F.col(item_id).cast("string").alias("item"),
                             F.explode(windows(F.col(text).cast("binary"))).alias("words"))
            .groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items")))


def word_document_counts(docs: DataFrame, words: set[bytes], text: str) -> dict[bytes, int]:
    """In how many of all documents each of ``words`` occurs; words in none are left out."""
    wanted = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for t in batch["text"]:
                found.update(wanted.value.intersection(words_of(t)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counts = (docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}


def window_index(windows: list[tuple[list[bytes], list[str]]], n_docs: dict[bytes, int]) -> dict:
    """Windows by their rarest word: (its place, the words, the items). Windows with a word that
    no document holds are left out."""
    index = defaultdict(list)
    for words, items in windows:
        place = min(range(len(words)), key=lambda i: n_docs.get(words[i], 0))
        if words[place] in n_docs:
            index[words[place]].append((place, words, items))
    return dict(index)


def window_hits(words: list[bytes], index: dict) -> tuple[set[int], set[str]]:
    """Positions of the words inside occurring windows, and the items these belong to."""
    covered: set[int] = set()
    found: set[str] = set()
    for at, word in enumerate(words) if not index.keys().isdisjoint(words) else ():
        for place, wanted, items in index.get(word, ()):
            start, end = at - place, at - place + len(wanted)
            if start >= 0 and end <= len(words) and words[start:end] == wanted:
                covered.update(range(start, end))
                found.update(items)
    return covered, found


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """What each document shares with the benchmark.

    Returns ``doc_id``, ``text_hash`` (64-bit hash of the text), ``n_words``, ``hit_words``
    (positions of words inside any occurring window) and ``items`` (sorted ids, as strings, of
    the items with such windows). Null texts have no words; an item without words has no
    window. Rows repeated with the same id and text give one row.

    The benchmark is looked for in blocks of about ``BLOCK_WINDOWS`` windows, each in a scan of
    its own, so it may be of any size.
    """
    windows = materialize(benchmark_windows(benchmark, item_id, item_text, window), "benchmark_windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    scans = []
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        cuts = [([w.encode() for w in r["words"]], r["items"]) for r in rows]
        n_docs = word_document_counts(docs, {w for words, _ in cuts for w in words}, text)
        scans.append(_scan(docs, window_index(cuts, n_docs), doc_id, text))
    return (reduce(DataFrame.unionByName, scans).groupBy("doc_id", "text_hash")
            .agg(F.max("n_words").alias("n_words"),
                 F.array_distinct(F.flatten(F.collect_set("hit_words"))).alias("hit_words"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def _scan(docs: DataFrame, index: dict, doc_id: str, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("n_words long, hit_words array<int>, items array<string>")
    def hits(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            words = words_of(t)
            covered, items = window_hits(words, shared.value)
            out.append((len(words), sorted(covered), sorted(items)))
        return pd.DataFrame(out, columns=["n_words", "hit_words", "items"])

    return (docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        hits(F.col(text).cast("binary")).alias("hits"))
            .select("doc_id", "text_hash", "hits.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item."""
    found = (benchmark_overlap(docs, benchmark, doc_id, text, item_id, item_text, window)
             .where(F.size("hit_words") > 0).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")))
    found = materialize(found, "contaminated")
    return docs.join(found, docs[doc_id].eqNullSafe(found["__id"]) & (F.xxhash64(docs[text]) == found["__hash"]),
                     "left_anti")
