"""Repeated passages are removed wherever they stand, and nothing else. Texts are invented."""

import random

from spendgrid.llm import line_dedup

SCHEMA = "doc_id long, text string, removed_windows string"


def prose(rng, words):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


def cleaned(spark, rows):
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    out = line_dedup.remove_repeated_passages(df)
    assert out.columns == df.columns
    return [(r.doc_id, r.text) for r in out.collect()]


def test_cutting_a_text_into_lines_loses_nothing():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["a", "bc", " ", "  ", "\n", "\n\n", "é", "longer words ", "\t"]) for _ in range(rng.randint(0, 80)))
        assert line_dedup.without_windows(text, []) == text


def test_texts_are_hashed_alike_alone_and_together():
    rng = random.Random(2)
    texts = [prose(rng, n) + "\n" * (n % 3) for n in range(0, 120, 7)] + [None, ""]
    hashes, owner, line = line_dedup.window_hashes(texts)
    for i, text in enumerate(texts):
        alone, _, at = line_dedup.window_hashes([text])
        assert hashes[owner == i].tolist() == alone.tolist()
        assert line[owner == i].tolist() == at.tolist()


def test_long_passages_stay_in_the_first_document_only(spark):
    rng = random.Random(3)
    passages = [prose(rng, 51), prose(rng, 80), "\n".join(prose(rng, 20) for _ in range(4))]
    own = {i: [prose(rng, 40), prose(rng, 40)] for i in range(30)}
    rows = []
    for i, (before, after) in own.items():
        passage, between = passages[i % 3], " " if i > 2 and i % 2 else "\n"
        rows.append((i, between.join([before, passage, after])))
    rows.append((30, prose(rng, 200)))
    found = dict(cleaned(spark, rows))
    for i, text in rows:
        if i < 3 or i == 30:
            assert found[i] == text
            continue
        left = found[i].split()
        removed = set(text.split()) - set(left)
        assert set(passages[i % 3].split()) >= removed or i % 2, "only the passage goes where it has lines of its own"
        assert passages[i % 3] not in found[i]
        assert len(removed & set(passages[i % 3].split())) > 0.5 * len(passages[i % 3].split())
        if not i % 2:
            assert found[i].split() == (own[i][0] + " " + own[i][1]).split()


def test_unrelated_documents_keep_a_phrase_that_they_share(spark):
    rng = random.Random(4)
    rows = []
    while len(rows) < 10:
        phrase = prose(rng, 6)
        pair = [f"{prose(rng, 30)} {phrase} {prose(rng, 30)}" for _ in range(2)]
        windows = line_dedup.window_hashes(pair)[0].tolist()
        if len(set(windows)) < len(windows):
            rows += [(len(rows) + k, text) for k, text in enumerate(pair)]
    assert sorted(cleaned(spark, rows)) == rows


def test_a_short_line_that_repeats_goes_whole(spark):
    rng = random.Random(5)
    line = next(t for t in iter(lambda: prose(rng, 12), "") if len(line_dedup.window_hashes([t])[0]))
    rows = [(1, line), (2, f"own words\n{line}\nmore"), (3, line)]
    assert dict(cleaned(spark, rows)) == {1: line, 2: "own words\nmore", 3: ""}


def test_windows_of_three_lines(spark):
    shared = "first line\nsecond line\nthird line"
    rows = [(5, f"{shared}\nown five"), (2, f"own two\n{shared}\nfourth line"), (7, f"{shared}\nfourth line"),
            (8, "second line\nthird line"), (9, f"{shared}\n\nx\n{shared}")]
    assert dict(cleaned(spark, rows)) == {
        2: f"own two\n{shared}\nfourth line", 5: "own five", 7: "", 8: "second line\nthird line", 9: "x"}


def test_of_equal_lines_the_first_window_stays(spark):
    rows = [(1, "\n".join(["la la"] * 5)), (2, "\n".join(["la la"] * 4)), (3, "x\ny\nx\ny\nx\ny\nz")]
    assert dict(cleaned(spark, rows)) == {1: "la la\nla la\nla la", 2: "", 3: "x\ny\nx\nz"}


def test_same_as_comparing_all_windows(spark):
    rng = random.Random(6)
    rows = [(i, "\n".join(rng.choice("abcd") for _ in range(rng.randint(0, 9)))) for i in range(60)]
    seen, expected = {}, {}
    for i, text in rows:
        lines = text.split("\n")
        gone = set()
        for at in range(len(lines) - 2):
            first = seen.setdefault(tuple(lines[at:at + 3]), (i, at))
            if first != (i, at):
                gone |= {n for n in range(at, at + 3) if first[0] != i or n > first[1] + 2}
        expected[i] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    assert dict(cleaned(spark, rows)) == expected


def test_repeats_nulls_and_missing_ids(spark):
    text = "a b\nc d\ne f"
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, ""), (None, "only\nhere\nthen")]
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted(cleaned(spark, rows), key=key) == sorted(
        [(1, text), (1, text), (2, ""), (None, ""), (3, None), (4, ""), (None, "only\nhere\nthen")], key=key)
    assert cleaned(spark, []) == []
