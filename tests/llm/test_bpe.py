"""Encoding against the tokenizer library, decoding against Python's own, and the round trip.
Texts are invented."""

import hashlib
import os
import random

import pytest
import tiktoken

from spendgrid.llm import bpe, queries

PARTS = ["hello", " ", "  ", "\n", "'re", "don't", "<|endoftext|>", "é", "日本", "😀", "123", " the", "!!!", "\x1c", "\x85", "ing",
         " World", "r", "\r\n", "　", "aaaa", "-", "a", "b"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as file:
        ranks = bpe.read_ranks(file.read())
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(4)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(2000)]
    words = ["".join(rng.choices("aeinorst!", k=rng.randint(1, 40))) for _ in range(2000)]
    return [*made, *words, "a" * 3000, " " * 500 + "x", "日本語" * 2000]


def test_ids_are_those_of_the_library(spark, path, library):
    rows = [(t, "clash") for t in [None, *texts()]]
    df = spark.createDataFrame(rows + rows[:9], "text string, token_ids string")
    out = bpe.with_decoded_text(bpe.with_token_ids(df, path), path)
    assert out.count() == len(rows) + 9 and out.columns == ["text", "token_ids", "decoded"]
    for r in out.collect():
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "")
    assert bpe.with_token_ids(df.where("false"), path).count() == 0


def test_little_memory_changes_no_ids(path, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 20)
    encoder = bpe.Encoder(library._mergeable_ranks)
    for text in texts()[:3000]:
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)


def test_repeated_words_are_encoded_once(library, monkeypatch):
    encoder, met = bpe.Encoder(library._mergeable_ranks), []
    run_ids = encoder._run_ids
    monkeypatch.setattr(encoder, "_run_ids", lambda run: met.append(run) or run_ids(run))
    text = "It's the hello, the world;\n the hello"
    assert encoder.encode_all([text, "", text]).to_pylist() == [library.encode_ordinary(text), [], library.encode_ordinary(text)]
    assert sorted(met) == sorted(["It", "'s", " the", " hello", ",", " world", ";", "\n the"])


@pytest.mark.parametrize("split", [bpe.SPLIT, r"[^,]+|,", r"\s?\S+|\s+"])
def test_words_and_white_space_of_all_kinds(library, split):
    encoder = bpe.Encoder(library._mergeable_ranks, split)
    own = tiktoken.Encoding("own", pat_str=split, mergeable_ranks=library._mergeable_ranks, special_tokens={})
    rng = random.Random(6)
    parts = [*"ab'slt1r .,!\n\t\r\x0b\x0c\x1c\x1f\x00\x7fé’た\xa0\x85\u2003\u3000»²٣", "'re", " ", "  "]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    assert encoder.encode_all(made).to_pylist() == [own.encode_ordinary(text) for text in made]


def test_texts_are_encoded_in_groups(spark, path, library, monkeypatch):
    monkeypatch.setattr(bpe, "TOGETHER", 100)
    df = spark.createDataFrame([(t,) for t in [None, *texts()[:500], None]], "text string").coalesce(1)
    for r in bpe.with_token_ids(df, path).collect():
        assert r.token_ids == library.encode_ordinary(r.text or "")


def test_invalid_bytes_become_replacement_characters():
    rng = random.Random(5)
    odd = [0x41, 0x80, 0xBF, 0xC2, 0xE0, 0xA0, 0xED, 0x9F, 0xF0, 0x90, 0xF4, 0x8F, 0xFF, 0xC0, 0xF5, 0xE1]
    stream = bpe.Decoder({bytes([b]): b for b in range(256)})
    for _ in range(20000):
        data = bytes(rng.choices(odd, k=rng.randint(0, 8)))
        shown = "".join(stream.feed([b]) for b in data) + stream.close()
        assert shown == data.decode("utf-8", "replace")


def test_digests_of_documents(spark, tmp_path):
    spark.createDataFrame([(1, "Two words"), (2, None), (3, "é")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in queries.encoded_documents(spark, str(tmp_path)).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found == {1: (2, digest("7571 2456"), digest("Two words")), 2: (0, digest(""), digest("")),
                     3: (1, digest("2634"), digest("é"))}
