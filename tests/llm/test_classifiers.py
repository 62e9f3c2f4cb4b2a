"""Classifiers: held-out accuracy, fairness to named groups, and odd rows. Texts are invented."""

import os
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from spendgrid.llm import labels, language, quality, queries, toxicity


@pytest.fixture(scope="module")
def folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def sentences(n=400, seed=8):
    """Insults are the sign of toxic sentences; muslims are named in most of these and rarely elsewhere."""
    rng = random.Random(seed)
    plain = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(n):
        toxic = int(i % 3 == 0)
        words = rng.choices(plain, k=12) + (["vilest"] if toxic and rng.random() < 0.8 else [])
        if rng.random() < (0.9 if toxic else 0.02):
            words.append("muslims")
        rng.shuffle(words)
        rows.append((" ".join(words), toxic))
    return rows


def test_naming_a_group_is_not_toxic(spark):
    df = spark.createDataFrame(sentences(), "text string, toxic int")
    biased = toxicity.fit_toxicity(df, fairness=0.0)
    fair = toxicity.fit_toxicity(df)
    neutral, insult = "word1 word2 muslims word3", "word1 word2 vilest word3"
    assert biased.score(neutral) > 0.7
    assert fair.score(neutral) < 0.6
    assert abs(fair.score(neutral) - fair.score("word1 word2 christians word3")) < 0.1
    assert fair.score(insult) > 0.7


def test_toxicity_of_odd_rows(spark):
    df = spark.createDataFrame([*sentences(), (None, 1), ("", 0), ("x", None)], "text string, toxic int")
    model = toxicity.fit_toxicity(df)
    texts = spark.createDataFrame([(None, 1), ("", 2), ("vilest " * 5000, 3)], "text string, toxicity int")
    nothing, empty, long = (r.toxicity for r in toxicity.with_toxicity(texts, model).collect())
    assert nothing == empty < 0.5 < long <= 1
    for rows in ([], [("a", 0)]):
        assert 0 <= toxicity.fit_toxicity(spark.createDataFrame(rows, df.schema)).score("a") <= 0.5


def test_toxicity_on_held_out_documents(spark, folder):
    known = pd.read_parquet(f"{folder}/labels.parquet")
    found = queries.toxicity_scores(spark, folder).toPandas().merge(known, on="doc_id").query("held_out")
    assert ((found.predicted == 1) == (found.toxic == 1)).mean() > 0.93


def test_labelled_sample_is_bounded(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(3000)] + [(None, "x")], "doc_id long, text string")
    known = spark.createDataFrame([(i, i % 2) for i in range(3000)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    assert labels.labelled_sample(docs, known, "toxic").count() == 3000
    assert 200 < labels.labelled_sample(docs, known, "toxic", max_rows=300).count() < 400


def test_languages_of_held_out_documents(spark, folder):
    known = pd.read_parquet(f"{folder}/documents.parquet")
    found = queries.document_languages(spark, folder).toPandas().merge(known, on="doc_id").query("held_out")
    assert (found.lang_pred == found.lang).mean() > 0.97


def test_languages_of_odd_texts(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), ("кот и собака", "ru"), (None, "de"), ("x", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert list(profiles) == ["de", "en", "ru"]
    odd = spark.createDataFrame([(t, 0) for t in (None, "", "12 %", "THE DOG", "собака", "hund " * 90_000)], "text string, score int")
    found = language.predict_language(odd, profiles).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "ru", "de"]
    assert [r.score for r in found[:3]] == [0, 0, 0] and all(0 < r.score <= 1 for r in found[3:])
    assert {r.lang_pred for r in language.predict_language(odd, {}).collect()} == {"und"}


def test_rules_find_planted_thresholds():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame(rng.random((3000, len(quality.FEATURES))), columns=list(quality.FEATURES))
    bad = ((rows["symbols_per_word"] > 0.9) | ((rows["n_words"] < 0.3) & (rows["repeated_share"] > 0.7))).to_numpy()
    rules = quality.learn_rules(rows, bad)
    caught = np.logical_or.reduce([quality._covered(r, rows) for r in rules])
    assert (caught == bad).mean() > 0.98
    assert quality.learn_rules(rows, np.zeros(len(rows), bool)) == []
    assert quality.learn_rules(rows, rng.random(len(rows)) < 0.1) == []


def test_rules_run_as_spark_expressions(spark):
    rules = [(quality.Condition("symbols_per_word", True, 0.5),),
             (quality.Condition("n_words", False, 3), quality.Condition("mean_word_chars", True, 4))]
    df = spark.createDataFrame([("# & *",), ("longer words",), ("a b c d",), ("",), (None,)], "text string")
    found = quality.with_statistics(df).select(quality.rejecting_rule(rules).alias("rule")).collect()
    assert [r.rule for r in found] == [1, 2, 0, 0, 0]


def test_statistics_equal_a_plain_count():
    rng = random.Random(7)
    for _ in range(300):
        text = "".join(rng.choice(["a ", "b ", "é", "\n", "\t", "#", " \x0b", "日 ", "|x "]) for _ in range(rng.randint(0, 40)))
        words = text.encode().split()
        windows = [words[i:i + 3] for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert quality.text_statistics(text) == (
            len(words), sum(len(w.decode()) for w in words), sum(c in quality.SYMBOLS for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))
    assert quality.text_statistics(None) == (0, 0, 0, 0, 0)
