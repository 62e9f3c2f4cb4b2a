"""Near-duplicates by SimHash, found with covering locality-sensitive hashing.

A document's fingerprint has 64 bits; two documents are near-duplicates if their fingerprints
differ in at most ``distance`` bits. Candidates meet in tables keyed by some of the bits. The
masks of the tables are structured so that any ``distance`` differing bits are all left out by
at least one mask: every near pair shares a bucket, so no link is missed (Pagh, "CoveringLSH",
2018).
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.llm.components import connected_components
from spendgrid.session import materialize

BITS = 64
#: Buckets with more fingerprints are divided by further masks before pairs are compared.
BUCKET_SIZE = 256
_BLOCK = 1 << 16
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    ones, total = np.zeros((8, 8), np.int64), len(words) - size + 1
    while len(hashes := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, _BLOCK), repeat(42)), np.uint64)):
        by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048)
        ones += by_byte.reshape(8, 256) @ _BYTE_BITS
    bits = np.packbits(2 * ones.ravel() > total, bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3,
                     name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` in a new long column ``name``.

    Words are separated by ASCII white space, A-Z are lower-cased and every repeat of a shingle
    counts. A shorter text is one shingle; null and blank texts get 0.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text)))


def covering_masks(distance: int, fixed: int = 0) -> list[int]:
    """Masks over the bits outside ``fixed``, each joined with ``fixed``.

    Bit i gets a non-zero vector of distance + 1 binary digits. There is a mask for every
    non-zero vector v, holding the bits whose vector has an odd product with v. Up to
    ``distance`` vectors never span the space, so some v is orthogonal to all of them, and its
    mask leaves those bits out.
    """
    # Single digits come first: over more than ``distance`` free bits no mask is then empty.
    vectors = sorted(range(1, 2 ** (distance + 1)), key=lambda v: (v.bit_count() > 1, v))
    free = [i for i in range(BITS) if not fixed >> i & 1]
    return [fixed | sum(1 << bit for k, bit in enumerate(free) if (vectors[k % len(vectors)] & v).bit_count() & 1)
            for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bucket_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within a bucket: each fingerprint with the smallest
    of its connected part, so their number stays below the number of fingerprints."""
    near = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= distance
    part = np.arange(len(prints))
    while True:
        lowest = np.where(near, part[None, :], len(prints)).min(axis=1)
        if (lowest == part).all():
            break
        part = lowest
    return [(int(prints[i]), int(prints[p])) for i, p in enumerate(part) if i != p]


def fingerprint_links(prints: DataFrame, distance: int, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` (one column,
    ``fingerprint``) exactly as all pairs within ``distance`` bits would.

    A bucket over ``bucket_size`` is divided by covering masks over its remaining bits. That
    keeps the guarantee, and each division leaves about half of the free bits, so a few
    divisions bound any bucket, however many near copies there are.
    """
    spark = prints.sparkSession
    bucket_size = max(bucket_size, 2**distance)  # what is left when no mask can divide it

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in bucket_links(np.asarray(x, np.int64), distance)]
                          for x in buckets])

    masks = {0}
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    found = []
    while True:
        finer = {_signed(m): [_signed(x) for x in covering_masks(distance, m)] for m in masks}
        table = spark.createDataFrame([(m, x) for m, xs in finer.items() for x in xs], "mask long, finer long")
        keyed = (rows.join(F.broadcast(table), "mask")
                 .select("fingerprint", F.col("finer").alias("mask"),
                         F.col("fingerprint").bitwiseAND(F.col("finer")).alias("key")))
        sizes = materialize(keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
        small = keyed.join(sizes.where(F.col("size") <= bucket_size), ["mask", "key"], "left_semi")
        found.append(small.groupBy("mask", "key").agg(F.sort_array(F.collect_set("fingerprint")).alias("prints"))
                     .select(F.explode(links("prints")).alias("link")).select("link.a", "link.b"))
        large = sizes.where(F.col("size") > bucket_size)
        masks = {r["mask"] % (1 << BITS) for r in large.select("mask").distinct().collect()}
        if not masks:
            break
        rows = materialize(keyed.join(large, ["mask", "key"], "left_semi")
                           .select("fingerprint", "mask").distinct(), "large_buckets")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: ``doc_id``, ``text_hash`` (64-bit hash of the text),
    ``fingerprint`` (long), ``group`` (the smallest fingerprint of the group) and
    ``component_id``, the smallest id that links of at most ``distance`` bits lead to, the
    document's own included. Documents without words have fingerprint 0 and are linked like any
    other. Null ids take no part in the smallest id; a group without any id gets null. Repeated
    rows stay repeated.
    """
    prints = materialize(
        with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words)
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "distinct_fingerprints")
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    grouped = (distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("group")))
    lowest = grouped.groupBy("group").agg(F.min("lowest").alias("component_id"))
    ids = grouped.join(lowest, "group").select("fingerprint", "group", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Documents without an id stay only where nothing in their group has one, and then one of
    them. Of rows repeated with the same id and text one stays. Columns are those of ``docs``.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept")
    kept = materialize(near_duplicate_groups(docs, doc_id, text, shingle_words, distance).groupBy("group").agg(first)
                       .select(F.col("kept.doc_id").alias("__id"), F.col("kept.text_hash").alias("__hash")), "kept")
    hashed = docs.withColumn("__text_hash", F.xxhash64(text))
    staying = hashed.join(kept, hashed[doc_id].eqNullSafe(kept["__id"]) & (F.col("__text_hash") == F.col("__hash")),
                          "left_semi")
    repeats = Window.partitionBy(doc_id, "__text_hash").orderBy(F.lit(0))
    return (staying.withColumn("__repeat", F.row_number().over(repeats)).where("__repeat = 1")
            .drop("__repeat", "__text_hash"))
