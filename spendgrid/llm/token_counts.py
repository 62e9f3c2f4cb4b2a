"""Exact token counts of every prefix of a text, for byte-level BPE tokenizers.

A tokenization is the one that BPE gives exactly if every two neighbouring tokens are what BPE
gives for their joined bytes. So the last token of each prefix follows from shorter prefixes,
and one pass stores the count of all of them. Truncation and budget questions are then answered
from the table, without encoding again.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text is cut into these pieces first; tokens never span two.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BEFORE_WORD = regex.compile(r"\s{2,}(?=\S)")
#: Pieces, beginnings of pieces and token pairs that a worker remembers; each starts anew beyond.
REMEMBERED = 1_000_000
_SHORT = 24
_NEVER = float("inf")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable Latin-1 characters for
    themselves, the other bytes in order from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class _Remembered(dict):
    """Results of ``compute`` by its argument."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class PrefixCounter:
    """Token counts by the vocabulary in a tokenizer's JSON file."""

    def __init__(self, spec: dict):
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.longest = max(map(len, self.tokens))
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.made_of = {a + b: (a, b) for a, b in self.ranks}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.prefixes: dict[bytes | None, bytes] = {}
        self.pieces = _Remembered(self._piece_counts)

    def _is_own_encoding(self, token: bytes) -> bool:
        """Whether BPE gives this one token for its bytes."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, _NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return True

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one edge of a token while it is merged, from a byte to the
        whole token, each with the rank of the merge that takes it up."""
        edge: list[tuple[bytes, float]] = [(token, _NEVER)]
        while len(edge[-1][0]) > 1:
            parts = self.made_of[edge[-1][0]]
            edge.append((parts[side], self.ranks[parts]))
        return edge[::-1]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether BPE gives exactly these two tokens for their joined bytes: no merge across the
        border comes before those that take up the parts beside it."""
        known = self.neighbours.get((left, right))
        if known is None:
            if left:
                lefts, rights = (self.edges.get(x) or self.edges.setdefault(x, self._edge(*x)) for x in ((left, 1), (right, 0)))
                i = j = 0
                while True:
                    (a, a_until), (b, b_until) = lefts[i], rights[j]
                    across = self.ranks.get((a, b), _NEVER)
                    # Of equal pairs the left one merges first.
                    known = not (across < a_until and across <= b_until)
                    if not known or a_until == b_until == _NEVER:
                        break
                    if a_until <= b_until:
                        i += 1
                    else:
                        j += 1
            else:
                known = self._is_own_encoding(right)
            self.neighbours[left, right] = known
        return known

    def _last_token(self, data: bytes, last: list[bytes]) -> bytes:
        """The last token of ``data``, from the last tokens of its shorter prefixes."""
        end = len(last)
        for start in range(max(0, end - self.longest), end):
            token = data[start:end]
            if token in self.tokens and self._stay_apart(last[start], token):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def _piece_counts(self, piece: str) -> bytes:
        """Counts for the piece's prefixes of 1, 2, ... characters, as packed 32-bit integers."""
        data = piece.encode()
        last, counts = [b""], [0]
        for end in range(1, len(data) + 1):
            # Words share their beginnings, so short prefixes are remembered across pieces.
            prefix = data[:end] if end <= _SHORT else None
            token = self.prefixes.get(prefix)
            if token is None:
                token = self._last_token(data, last)
                if prefix:
                    self.prefixes[prefix] = token
            last.append(token)
            counts.append(counts[end - len(token)] + 1)
        if piece in ("'re", "'ve", "'ll"):
            counts[2] = 2  # cut short, these are an apostrophe and a word
        if len(data) > len(piece):
            counts = [0, *(counts[end] for end in accumulate(len(c.encode()) for c in piece))]
        return array("i", counts[1:]).tobytes()

    def _plain_counts(self, text: str) -> np.ndarray:
        pieces = PIECES.findall(text)
        for memory in (self.pieces, self.prefixes, self.neighbours):
            if len(memory) > REMEMBERED:
                memory.clear()
        inside = np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        before = np.cumsum(inside[ends - 1]) - inside[ends - 1]
        counts = np.concatenate(([0], inside + np.repeat(before, lengths))).astype(np.int32)
        # Before a word, white space gives it its last character; without the word it keeps it.
        for space in _BEFORE_WORD.finditer(text):
            alone = np.frombuffer(self._piece_counts(space[0]), np.int32)[-1]
            counts[space.end()] = counts[space.start()] + alone
        return counts

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, ... characters; the last entry counts the whole text."""
        table, start, done = [np.zeros(1, np.int32)], 0, 0
        for special in self.special.finditer(text) if self.special else ():
            # Short of its last character a special token is ordinary text.
            counts = self._plain_counts(text[start:special.end() - 1])
            table.append(counts[1:] + done)
            done += counts[special.start() - start] + 1
            table.append(np.array([done], np.int32))
            start = special.end()
        return np.concatenate([*table, self._plain_counts(text[start:])[1:] + done])


@lru_cache(maxsize=2)
def _counter(spec: str) -> PrefixCounter:
    return PrefixCounter(json.loads(spec))


def _shared_spec(docs: DataFrame, tokenizer_json: str):
    with open(tokenizer_json, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def with_prefix_counts(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``docs`` with ``prefix_tokens``: entry i + 1 counts the tokens of the first i characters.

    Counts are those of the tokenizer itself without added begin or end tokens; its special
    tokens count as one where they stand in a text. Null texts are like empty ones.
    """
    spec = _shared_spec(docs, tokenizer_json)

    @F.pandas_udf("array<int>")
    def table(texts: pd.Series) -> pd.Series:
        return pd.Series([_counter(spec.value).prefix_counts(t or "") for t in texts])

    return docs.withColumn("prefix_tokens", table(text))


def with_token_counts(docs: DataFrame, tokenizer_json: str, budget: int, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``fitting_chars``, the length of the longest prefix of
    ``text`` that has at most ``budget`` tokens, both read from the table of prefix counts."""
    spec = _shared_spec(docs, tokenizer_json)

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def count(texts: pd.Series) -> pd.DataFrame:
        tables = (_counter(spec.value).prefix_counts(t or "") for t in texts)
        return pd.DataFrame([(t[-1], np.flatnonzero(t <= budget)[-1]) for t in tables],
                            columns=["n_tokens", "fitting_chars"])

    return (docs.drop("n_tokens", "fitting_chars", "__tokens").withColumn("__tokens", count(text))
            .select("*", "__tokens.*").drop("__tokens"))
