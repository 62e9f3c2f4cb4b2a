"""Benchmark passages in documents against a search of every window."""

import random
import re

from spendgrid.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        words, covered, found = plain_words(text), set(), set()
        for item, passage in items:
            wanted = plain_words(passage)
            size = min(window, len(wanted))
            cuts = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
            for at in range(len(words)):
                if tuple(words[at:at + size]) in cuts:
                    covered.update(range(at, at + size))
                    found.add(str(item))
        out[doc_id] = (len(words), sorted(covered), sorted(found))
    return out


def rows():
    rng = random.Random(2)
    vocabulary = [*"abcdefg", "Éa", "x1", "日本", "the"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 14, 40])))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "--"), (23, items[4][1]), (None, "no id given here")]
    docs = [(0, None), (1, ""), (2, "..."), (3, "no ID-given, here")]
    for i in range(4, 80):
        parts = rng.choices(vocabulary, k=60)
        passage = rng.choice(items[:20])[1].split()
        parts[10:10] = passage[rng.randint(0, 2):] if i % 2 else []
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts)))
    return docs, items


def test_overlap_equals_brute_force(spark, monkeypatch):
    docs, items = rows()
    expected = brute_force(docs, [(i, t) for i, t in items if i is not None])
    d = spark.createDataFrame([(i, t, "clash") for i, t in docs] + [(*docs[5], "clash")], "doc_id long, text string, items string")
    b = spark.createDataFrame(items, "item_id long, text string").dropna(subset="item_id")
    for block in (200_000, 40):  # in one scan, and in several
        monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
        found = decontaminate.benchmark_overlap(d, b).collect()
        assert {r.doc_id: (r.n_words, sorted(r.hit_words), r["items"]) for r in found} == expected
        assert len(found) == len(docs)
    kept = decontaminate.drop_contaminated(d, b)
    assert kept.columns == d.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, covered, _) in expected.items() if not covered}


def test_items_without_an_id_still_count_as_contamination(spark):
    d = spark.createDataFrame([(1, "so no id given here then"), (2, "clean")], "doc_id long, text string")
    b = spark.createDataFrame([(None, "no id given here")], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.drop_contaminated(d, b).collect()] == [2]


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r["items"]) for r in decontaminate.benchmark_overlap(d, none).collect()] == [(2, [])]
    assert decontaminate.benchmark_overlap(d.where("false"), none).count() == 0
