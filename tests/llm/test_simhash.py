"""Fingerprints, links and groups against brute force over invented texts."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from spendgrid.llm import simhash
from spendgrid.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, key int"


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def near(prints, distance):
    return [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= distance]


def invented_texts(seed=3, families=12, copies=9):
    rng = random.Random(seed)
    words = ["ab", "Cde", "fé", "x", "Longer", "word", "日本", "q1", "zz", "the"]
    out = [None, "", " \t", "one", "one two", "ONE TWO", "one  two", "é É"]
    for _ in range(families):
        base = rng.choices(words, k=rng.randint(4, 150))
        for _ in range(copies):
            changed = list(base)
            changed[rng.randrange(len(changed))] = rng.choice(words)
            out.append(" ".join(changed))
        out += [" ".join(base)] * 2
    return out


def test_fingerprints_equal_a_plain_computation():
    for text in invented_texts():
        assert simhash.fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_some_mask_leaves_out_any_few_bits(distance):
    rng = random.Random(distance)
    masks = simhash.covering_masks(distance)
    finer = simhash.covering_masks(distance, masks[0])
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), distance))
        assert any(not m & bits for m in masks)
        assert any(not (m & ~masks[0]) & bits for m in finer)


@pytest.mark.parametrize("bucket_size", [8, 256])
def test_links_connect_what_all_near_pairs_connect(spark, bucket_size):
    """Crowded buckets are divided again and again without losing a link."""
    rng = random.Random(5)
    prints = {rng.getrandbits(64) - 2**63 for _ in range(5)}
    for p in list(prints):
        for _ in range(25):
            p ^= sum(1 << b for b in rng.sample(range(6), rng.randint(1, 4))) - 2**63 * rng.randint(0, 1)
            prints.add(p)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(df, 3, bucket_size).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 60 for a, b in links)
    assert components(prints, links) == components(prints, near(prints, 3))


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links for n in (a, b) if a != b}
    assert found == components(nodes, links)


def test_groups_equal_brute_force(spark):
    texts = invented_texts()
    rows = [(i * 7 % 1000, t, "taken", 0) for i, t in enumerate(texts)] + [(3 * 7, texts[3], "taken", 0), (None, "alone here", None, 1)]
    prints = {p - 2**64 if p >> 63 else p for p in map(plain_fingerprint, {t for _, t, _, _ in rows})}
    group = components(prints, near(prints, 3))
    lowest = {}
    for doc_id, text, _, _ in rows:
        g = group[simhash.fingerprint(text, 3)]
        if doc_id is not None:
            lowest[g] = min(lowest.get(g, doc_id), doc_id)
    df = spark.createDataFrame(rows, SCHEMA)
    found = simhash.near_duplicate_groups(df).collect()
    expected = [(i, simhash.fingerprint(t, 3), lowest.get(group[simhash.fingerprint(t, 3)])) for i, t, _, _ in rows]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted([(r.doc_id, r.fingerprint, r.component_id) for r in found], key=key) == sorted(expected, key=key)

    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(lowest.values())
    assert ids.count(None) == 1


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_documents_without_ids_keep_one_of_a_group(spark):
    df = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (None, "e f g h")], "doc_id long, text string")
    assert sorted(r.text for r in simhash.drop_near_duplicates(df).select(F.col("text")).collect()) == ["a b c d", "e f g h"]
