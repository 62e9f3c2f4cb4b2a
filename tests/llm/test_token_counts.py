"""Prefix counts against the tokenizer library, encoding every prefix anew."""

import os
import random

import pytest
from tokenizers import Tokenizer

from spendgrid.llm import token_counts

PARTS = ["hello", " ", "  ", "\n", "\t", "'re", "'ll", "don't", "<|endoftext|>", "<|endof", "é", "日本", "😀", "123", " the",
         "!!!", " ", "\x1c", "ing", " World", "'", "r", "\r\n", "%%%", "　", "ß", "aaaa", "----"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_has_its_exact_count(spark, path):
    tokenizer, rng = Tokenizer.from_file(path), random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 9))) for _ in range(400)] + ["a" * 300, " " * 200 + "x", "é" * 90]
    df = spark.createDataFrame([(t, 0) for t in texts], "text string, prefix_tokens int")
    for r in token_counts.with_prefix_counts(df, path).collect():
        assert r.prefix_tokens == [encoded(tokenizer, r.text[:i]) for i in range(len(r.text) + 1)]


def test_truncation_to_a_budget(spark, path):
    tokenizer, rng = Tokenizer.from_file(path), random.Random(6)
    texts = [None, "", *("".join(rng.choices(PARTS, k=30)) for _ in range(60))]
    df = spark.createDataFrame([(t, "clash") for t in texts], "text string, n_tokens string")
    for r in token_counts.with_token_counts(df, path, budget=12).collect():
        text = r.text or ""
        assert r.n_tokens == encoded(tokenizer, text)
        assert r.fitting_chars == max(i for i in range(len(text) + 1) if encoded(tokenizer, text[:i]) <= 12)
    assert token_counts.with_token_counts(df.where("false"), path, budget=12).count() == 0
