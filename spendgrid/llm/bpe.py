"""Byte-level BPE: texts to token ids by a transducer that reads each byte once, and back.

Two neighbouring tokens stand in an encoding exactly if BPE leaves them apart, which their merges
decide. So a piece of text can be read byte by byte: every open path is a last token and the bytes
since, which must begin some token. A set of open paths is one state of a deterministic transducer.
States and their transitions are made when a text first needs them. Tokens that all open paths
share are final and emitted at once; the paths are no longer than the longest token, so few bytes
of lookahead settle each of them.

Decoding feeds tokens to a state machine that holds back the bytes of an unfinished character, so a
stream can be shown while it arrives.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Sequence
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text; each match is encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States that a worker remembers, whole pieces, and unfinished characters in decoding; beyond that
#: it starts anew. A forgotten piece is cheap as long as its states are there.
REMEMBERED = 350_000
REMEMBERED_PIECES = 400_000
REMEMBERED_STARTS = 5_000
#: Longer pieces are not remembered.
LONG_PIECE = 64
#: Texts are encoded together up to about this many bytes.
TOGETHER = 1 << 23
_NEVER = 1 << 62


def _sure_cuts() -> tuple[np.ndarray, np.ndarray]:
    """By two neighbouring bytes: whether ``SPLIT`` always starts a piece at the second one, and
    whether they may end a white-space character beyond ASCII. After such a one no cut is sure."""
    letters, digits, signs, spaces = (list(chars.encode()) for chars in (
        string.ascii_letters, string.digits, string.punctuation, string.whitespace))
    cuts, space_ends = np.zeros((2, 256, 256), bool)
    for kind, others in (letters, digits + signs), (digits, letters + signs), (signs, letters + digits):
        cuts[np.ix_(kind, others + spaces)] = True
    cuts[0x80:, spaces] = True
    cuts[ord("'"), letters] = False
    for char in map(chr, range(0x80, 0x3001)):
        if char.isspace():
            space_ends[tuple(char.encode()[-2:])] = True
    return cuts.ravel(), space_ends.ravel()


_CUTS, _SPACE_ENDS = _sure_cuts()


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank, which is its id, per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class Encoder:
    """Token ids of texts by the ranks of a vocabulary that holds every byte.

    An open path is three entries of a state: the last token before the open bytes (-1: none), the
    node of these bytes in the tree of all tokens, and the tokens on the way that are not emitted
    yet. Tokens are packed as 32-bit integers, and steps are keyed by state and byte in one number:
    millions of them are then no work for the garbage collector.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.split = regex.compile(split)
        self.ranks = ranks
        self._compile()
        self.pieces: dict[str, bytes] = {}
        self._forget_states()

    def _compile(self) -> None:
        """Find the two tokens that each token is merged from, and build the tree of tokens. One
        that merging never gives is only used for a piece that equals it."""
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.children: dict[int, int] = {}
        self.token_at = [-1]
        for token, rank in sorted(self.ranks.items(), key=lambda item: item[1]):
            parts = [self.ranks[token[i:i + 1]] for i in range(len(token))]
            while len(parts) > 2:
                first, at = min((self.merged.get(pair, _NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if first == _NEVER:
                    break
                parts[at:at + 2] = [first]
            if len(parts) > 2:
                continue
            if len(parts) == 2:
                self.halves[rank] = (parts[0], parts[1])
                self.merged[parts[0], parts[1]] = rank
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = rank
        self.inner = {key >> 8 for key in self.children}

    def _forget_states(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.paths: list[tuple] = []
        self.steps: dict[int, int] = {}
        self.emitted: dict[int, bytes] = {}
        self._number((-1, 0, b""))

    def _number(self, paths: tuple) -> int:
        number = self.numbers.setdefault(paths, len(self.paths))
        if number == len(self.paths):
            self.paths.append(paths)
        return number

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE gives exactly these two tokens for their joined bytes.

        Undoes their merges from the last to the first. At no time may the parts at the border
        have a merge that comes before the one undone last."""
        before = _NEVER
        while True:
            if self.merged.get((left, right), _NEVER) < before:
                return False
            made_left = left if left in self.halves else -1
            made_right = right if right in self.halves else -1
            if made_left == made_right == -1:
                return True
            if made_left > made_right:
                before, left = left, self.halves[left][1]
            else:  # of equal merges the left one comes first
                before, right = right + 1, self.halves[right][0]

    def _step(self, state: int, byte: int) -> int:
        """Extend all paths of a state by a byte and remember what can be emitted.

        The bytes so far have one encoding, so only one path can end here; it comes last."""
        children, inner, old = self.children, self.inner, self.paths[state]
        paths, ended = [], -1
        for i in range(0, len(old), 3):
            node = children.get(old[i + 1] << 8 | byte)
            if node is None:
                continue
            if ended < 0:
                token = self.token_at[node]
                if token >= 0 and (old[i] < 0 or self._stay_apart(old[i], token)):
                    ended, tokens = token, old[i + 2] + token.to_bytes(4, "little")
            if node in inner:
                paths += old[i], node, old[i + 2]
        paths += ended, 0, tokens
        # Oldest paths come first and mostly wait for nothing.
        final = len(commonprefix(paths[2::3])) & ~3 if paths[2] else 0
        if final:
            self.emitted[state << 8 | byte] = tokens[:final]
            paths[2::3] = [waiting[final:] for waiting in paths[2::3]]
        # The next state leaves room for the next byte; a complement tells that the step emits tokens.
        step = self._number(tuple(paths)) << 8
        step = self.steps[state << 8 | byte] = ~step if final else step
        return step

    def piece_ids(self, data: bytes) -> bytes:
        """The tokens of one match of the split pattern, packed."""
        if data in self.ranks:
            return self.ranks[data].to_bytes(4, "little")
        found, state, steps = [], 0, self.steps
        for byte in data:
            try:
                step = steps[state | byte]
            except KeyError:
                if len(self.paths) >= REMEMBERED:
                    old = self.paths[state >> 8]
                    self._forget_states()
                    state, steps = self._number(old) << 8, self.steps
                step = self._step(state >> 8, byte)
            if step < 0:
                found.append(self.emitted[state | byte])
                step = ~step
            state = step
        return b"".join(found) + self.paths[state >> 8][-1]

    def _run_ids(self, run: str) -> bytes:
        """The tokens of all pieces of a run, packed."""
        pieces, found = self.pieces, []
        for piece in self.split.findall(run):
            packed = pieces.get(piece)
            if packed is None:
                packed = self.piece_ids(piece.encode())
                if len(piece) <= LONG_PIECE:
                    if len(pieces) >= REMEMBERED_PIECES:
                        pieces.clear()
                    pieces[piece] = packed
            found.append(packed)
        return b"".join(found)

    def _run_starts(self, data: bytes) -> np.ndarray:
        """Where the runs of a text start: wherever ``SPLIT`` surely starts a piece. With another
        pattern, all of the text is one run."""
        starts = np.zeros(len(data), bool)
        starts[:1] = True
        if self.split.pattern == SPLIT and len(data) > 1:
            codes = np.frombuffer(data, np.uint8)
            pairs = codes[:-1].astype(np.uint16) << 8 | codes[1:]
            starts[1:] = _CUTS[pairs]
            starts[2:] &= ~_SPACE_ENDS[pairs[:-1]]
        return np.flatnonzero(starts)

    def encode_all(self, texts: Sequence[str]) -> pa.ListArray:
        """The token ids of each text, without special tokens. Each distinct run is encoded once."""
        data, bounds, ends = bytearray(), [], [0]
        for text in texts:
            encoded = text.encode()
            bounds.append(self._run_starts(encoded) + len(data))
            ends.append(ends[-1] + len(bounds[-1]))
            data += encoded
        bounds = np.concatenate([*bounds, [len(data)]])
        runs = pa.LargeStringArray.from_buffers(ends[-1], pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        del data, bounds
        packed = pa.array(map(self._run_ids, runs.dictionary.to_pylist()), pa.large_binary()).take(runs.indices)
        del runs
        _, offsets, tokens = packed.buffers()
        token_ends = np.frombuffer(offsets, np.int64)[ends] // 4
        return pa.ListArray.from_arrays(token_ends.astype(np.int32), np.frombuffer(tokens or b"", "<i4", token_ends[-1]))

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text, without special tokens."""
        return self.encode_all([text]).values.to_numpy()


#: First bytes of characters of several bytes: how many follow, and the range of the next one.
_LEADS = ({b: (1, 0x80, 0xBF) for b in range(0xC2, 0xE0)} | {b: (2, 0x80, 0xBF) for b in range(0xE0, 0xF0)}
          | {b: (3, 0x80, 0xBF) for b in range(0xF0, 0xF5)}
          | {0xE0: (2, 0xA0, 0xBF), 0xED: (2, 0x80, 0x9F), 0xF0: (3, 0x90, 0xBF), 0xF4: (3, 0x80, 0x8F)})


def utf8_step(held: bytes, byte: int) -> tuple[str, bytes]:
    """Feed one byte after the ``held`` bytes of an unfinished character: the text that is now
    complete, and the bytes to hold. Each longest start of a character that can't go on, and each
    byte that starts none, becomes U+FFFD."""
    if held:
        more, low, high = _LEADS[held[0]]
        if len(held) > 1:
            low, high = 0x80, 0xBF
        if not low <= byte <= high:
            text, held = utf8_step(b"", byte)
            return "�" + text, held
        held += bytes([byte])
        return (held.decode(), b"") if len(held) > more else ("", held)
    if byte < 0x80:
        return chr(byte), b""
    return ("", bytes([byte])) if byte in _LEADS else ("�", b"")


class Decoder:
    """Text of token ids that arrive in any portions."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: By held bytes and token: the completed text and the bytes held then.
        self.steps: dict[bytes, dict[int, tuple[str, bytes]]] = {}
        #: Texts of the tokens met so far that hold whole characters only.
        self.whole: dict[int, str] = {}
        self.held = b""

    def _step(self, held: bytes, token: int) -> tuple[str, bytes]:
        done, left = [], held
        for byte in self.tokens[token]:
            text, left = utf8_step(left, byte)
            done.append(text)
        step = self.steps[held][token] = "".join(done), left
        if not held and not left:
            self.whole[token] = step[0]
        return step

    def feed(self, ids: Sequence[int]) -> str:
        """The text that these tokens complete."""
        texts, held = [], self.held
        if not held:
            known = list(map(self.whole.get, ids))
            if None not in known:
                return "".join(known)
        if len(self.steps) >= REMEMBERED_STARTS:
            self.steps.clear()
        steps = self.steps.setdefault(held, {})
        for token in ids:
            text, left = steps.get(token) or self._step(held, token)
            texts.append(text)
            if left != held:
                held, steps = left, self.steps.setdefault(left, {})
        self.held = held
        return "".join(texts)

    def close(self) -> str:
        """What remains at the end of a stream: U+FFFD for an unfinished character."""
        held, self.held = self.held, b""
        return "�" if held else ""


@lru_cache(maxsize=2)
def _encoder(data: bytes, split: str) -> Encoder:
    return Encoder(read_ranks(data), split)


@lru_cache(maxsize=2)
def _decoder(data: bytes) -> Decoder:
    return Decoder(read_ranks(data))


def _shared_ranks(docs: DataFrame, ranks_file: str):
    with open(ranks_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def with_token_ids(docs: DataFrame, ranks_file: str, text: str = "text", split: str = SPLIT) -> DataFrame:
    """``docs`` with the BPE token ids of ``text`` in ``token_ids``, which replaces a column of
    that name. Null texts are like empty ones and have none. Special tokens in a text are ordinary
    text. Rows are independent, so repeated ones get equal ids."""
    ranks = _shared_ranks(docs, ranks_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, texts = _encoder(ranks.value, split), texts.fill_null("")
        groups = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TOGETHER
        starts = [*np.flatnonzero(np.diff(groups, prepend=-1)), len(texts)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(
            encoder.encode_all(texts[start:end].to_pylist()) for start, end in zip(starts, starts[1:]))])

    return docs.withColumn("token_ids", encode(text))


def with_decoded_text(docs: DataFrame, ranks_file: str, token_ids: str = "token_ids") -> DataFrame:
    """``docs`` with the text of ``token_ids`` in ``decoded``, which replaces a column of that
    name. Null and empty lists give an empty text, invalid UTF-8 gives U+FFFD."""
    ranks = _shared_ranks(docs, ranks_file)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        decoder = _decoder(ranks.value)
        return pa.array((decoder.feed(ids.values.to_numpy().tolist() if ids.is_valid else ()) + decoder.close() for ids in lists),
                        pa.string())

    return docs.withColumn("decoded", decode(token_ids))
