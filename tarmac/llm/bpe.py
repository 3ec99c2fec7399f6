"""Byte-level BPE encoding and decoding as streaming transducers.

The merge list of a public tokenizer fixes how far a later byte can change an earlier token: each change
reaches one token further left only through a merge that comes later in the list and whose right part
begins with the token just changed.  The longest such chain, in bytes, is the sufficient lookahead.  Long
pieces of text are encoded window by window, and a token is emitted once it lies further than that from the
window's end; so memory doesn't grow with a piece.  Decoding feeds the tokens' bytes to an incremental UTF-8
decoder, which holds back an unfinished character.

NULL and empty texts have no tokens and decode to the empty text.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tarmac.llm.tables import ready, strings

CACHED_PIECES = 65_536
SHORT_BYTES = 48
DECODED_TOKENS = 65_536
_NO_MERGE = 1 << 62

_SPACE = r"\t-\r \x85\xa0  -     　"
_LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ʯ"


def _pieces(letter: str, digit: str) -> str:
    """The split pattern of byte-level BPE: contractions, letters, digits, other signs, white space."""
    return (rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{digit}]+| ?[^{_SPACE}{letter}{digit}]+"
            rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


_ANY_PIECES = regex.compile(_pieces(r"\p{L}", r"\p{N}"))
# The same pattern for texts of ASCII and Latin letters only, which the standard library splits faster.
_LATIN_PIECES = re.compile(_pieces(_LATIN, "0-9"))
_BEYOND_LATIN = re.compile(rf"[^\x00-\x7f{_LATIN}]")


def byte_chars() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            content = json.load(f)
        chars, model = byte_chars(), content["model"]
        ids = {bytes(chars[c] for c in token): i for token, i in model["vocab"].items() if all(c in chars for c in token)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.table = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
        self.bytes = [ids[bytes([b])] for b in range(256)]
        self.merges: dict[tuple[int, int], int] = {}  # place in the list << 32 | merged token
        for rank, pair in enumerate(model["merges"]):
            a, b = (bytes(chars[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[ids[a], ids[b]] = rank << 32 | ids[a + b]
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        reach: dict[bytes, int] = {}
        for left, right in self.merges:
            a, b = self.tokens[left], self.tokens[right]
            longest = len(a) + max((reach.get(b[:k], 0) for k in range(1, len(b) + 1)), default=0)
            reach[a] = max(reach.get(a, 0), longest)
        return max(reach.values(), default=0)


class Encoder:
    """Text to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.merges = vocabulary, vocabulary.merges
        self.cache = _Pieces(self)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def merge(self, piece: bytes) -> list[int]:
        """All merges of a piece, earliest in the list first."""
        ids, pairs = [self.vocabulary.bytes[b] for b in piece], self.merges
        if len(ids) > SHORT_BYTES:
            return self._merge_long(ids)
        found = [pairs.get(pair, _NO_MERGE) for pair in pairwise(ids)]
        while found and (first := min(found)) < _NO_MERGE:
            at = found.index(first)
            ids[at: at + 2] = [first & 0xFFFFFFFF]
            del found[at]
            if at:
                found[at - 1] = pairs.get((ids[at - 1], ids[at]), _NO_MERGE)
            if at < len(found):
                found[at] = pairs.get((ids[at], ids[at + 1]), _NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        merges, size = self.merges, len(ids)
        after, before = [*range(1, size), -1], [*range(-1, size - 1)]
        heap = [(merges[pair], k, *pair) for k, pair in enumerate(pairwise(ids)) if pair in merges]
        heapq.heapify(heap)
        while heap:
            _, k, a, b = heapq.heappop(heap)
            n = after[k]
            if ids[k] != a or n < 0 or ids[n] != b:
                continue
            ids[k], ids[n], after[k] = merges[a, b] & 0xFFFFFFFF, -1, after[n]
            if after[n] >= 0:
                before[after[n]] = k
            for left, right in ((before[k], k), (k, after[k])):
                if left >= 0 and right >= 0 and (pair := (ids[left], ids[right])) in merges:
                    heapq.heappush(heap, (merges[pair], left, *pair))
        return [i for i in ids if i >= 0]

    def stream(self, piece: bytes, window: int = 0) -> Iterator[int]:
        """Tokens of a piece of any length, each emitted once no later byte can change it."""
        lookahead = self.vocabulary.lookahead
        window = max(window, 2 * lookahead + SHORT_BYTES)
        at = 0
        while at < len(piece):
            end = at + window
            for token in self.merge(piece[at:end]):
                size = len(self.vocabulary.tokens[token])
                if end < len(piece) and at + size > end - lookahead:
                    break
                at += size
                yield token

    def encode(self, text: str) -> bytes:
        out, cache = [], self.cache
        for part in self.special.split(text) if self.special else [text]:
            if part in self.vocabulary.special:
                out.append(self.vocabulary.special[part].to_bytes(4, "little"))
                continue
            pieces = (_ANY_PIECES if _BEYOND_LATIN.search(part) else _LATIN_PIECES).findall(part)
            out += map(cache.__getitem__, pieces)
        return b"".join(out)


class _Pieces(dict):
    """Packed tokens of the pieces met so far; emptied when full."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass")
        ids = self.encoder.merge(data) if len(data) <= SHORT_BYTES else [*self.encoder.stream(data)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(data) <= SHORT_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


def decode(tokens: list[bytes], ids: Iterable[np.ndarray]) -> Iterator[str]:
    """Text of blocks of token ids as far as it is complete; invalid bytes become U+FFFD, unknown ids nothing."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for block in ids:
        yield decoder.decode(b"".join(map(tokens.__getitem__, block[block < len(tokens)].tolist())))
    yield decoder.decode(b"", True)


_encoders: dict[int, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder, with its cache of pieces, for all tasks of a Python worker."""
    key = id(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def _encode(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, tokens: str) -> Iterator[pa.RecordBatch]:
    """Batches with their last column, the text, replaced by its tokens."""
    encoder = _encoder(vocabulary)
    for b in batches:
        packed = pa.array([encoder.encode(t) for t in strings(b.columns[-1])], pa.binary())
        yield pa.RecordBatch.from_arrays([*b.columns[:-1], packed], names=[*b.schema.names[:-1], tokens])


def _decode(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, place: int, text: str) -> Iterator[pa.RecordBatch]:
    """Batches with the text of the tokens at ``place`` as a further column."""
    for b in batches:
        texts = []
        for packed in b.column(place).to_pylist():
            ids = np.frombuffer(packed or b"", "<u4")
            texts.append("".join(decode(vocabulary.table, (ids[k: k + DECODED_TOKENS] for k in range(0, len(ids), DECODED_TOKENS)))))
        yield b.append_column(text, pa.array(texts, pa.string()))


def _text_last(docs: DataFrame, text: str, tokens: str) -> DataFrame:
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, tokens)], text)


def encoded(docs: DataFrame, file: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``tokens``: its ids as little-endian unsigned 32-bit integers.

    ``file`` is a byte-level BPE tokenizer file that the driver can open.  A column that is already named like
    ``tokens`` is replaced too.
    """
    shared = ready(docs.sparkSession).sparkContext.broadcast(Vocabulary(file))
    docs = _text_last(docs, text, tokens)
    return docs.mapInArrow(lambda batches: _encode(batches, shared.value, tokens),
                           StructType([*docs.schema.fields[:-1], StructField(tokens, BinaryType())]))


def decoded(tokens: DataFrame, file: str, column: str = "tokens", text: str = "text") -> DataFrame:
    """``tokens`` with the packed ids' text in a new column ``text``; NULL decodes to the empty text."""
    shared = ready(tokens.sparkSession).sparkContext.broadcast(Vocabulary(file))
    tokens = tokens.drop(text)
    place = tokens.columns.index(column)
    return tokens.mapInArrow(lambda batches: _decode(batches, shared.value, place, text),
                             StructType([*tokens.schema.fields, StructField(text, StringType())]))


def round_trip(docs: DataFrame, file: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """The rows of ``decoded(encoded(docs))``, made in one pass, so that a task needs one Python worker and not two."""
    shared = ready(docs.sparkSession).sparkContext.broadcast(Vocabulary(file))
    docs = _text_last(docs, text, tokens)
    place = len(docs.columns) - 1
    return docs.mapInArrow(lambda batches: _decode(_encode(batches, shared.value, tokens), shared.value, place, text),
                           StructType([*docs.schema.fields[:-1], StructField(tokens, BinaryType()), StructField(text, StringType())]))
