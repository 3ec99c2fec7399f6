"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton reads a document word by word and always knows how many of the last words occur together
in some test item.  Once ten do, those words are a leaked window; an item of fewer words counts as one
window.  Only runs of words that all occur in the test items are read by the automaton.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.  NULL and
empty texts have no words.  Items that repeat, share passages or contain each other all count.

Test items are dealt into blocks of about ``BLOCK_WORDS`` words.  Tasks build one automaton for each block and store it,
so no process ever holds more than one.  A single block reads the documents in the pass that reports or cuts.  With
several, each block reads all documents in a pass of its own and leaves only the leaked texts' spans, which are then
joined to the documents by the text's digest.  An item longer than a block is not divided.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import batch, ready, stored, strings
from tarmac.llm.words import NOT_ALPHANUMERIC, Splitter, Words, text_blocks

WINDOW_WORDS = 10
BLOCK_WORDS = 500_000  # words of test items in one automaton


@dataclass
class Automaton:
    """Suffix automaton over word numbers; ``items`` has the items of each state that is a whole window."""
    window: int = WINDOW_WORDS
    vocabulary: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: dict[int, set[str]] = field(default_factory=dict)
    short: dict[int, tuple[int, set[str]]] = field(default_factory=dict)
    shortest: int = WINDOW_WORDS

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the strings that reach ``target`` from ``state`` a state of their own."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.step[state][word])
        return new

    def read(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """After each word: its place, the state and the length of the longest match, ``window`` at most."""
        state = matched = 0
        for place, word in enumerate(words):
            while state and word not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.step[state]:
                state, matched = self.step[state][word], matched + 1
                if matched >= self.window:
                    while self.length[self.link[state]] >= self.window:
                        state = self.link[state]
                    matched = self.window
            yield place, state, matched

    def windows(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """First and last place of each window found, with its items."""
        for place, state, matched in self.read(words):
            if matched == self.window:
                yield place - matched + 1, place, self.items[state]
            while self.short and state > 0:
                size, items = self.short.get(state, (matched + 1, ()))
                if size <= matched:
                    yield place - size + 1, place, items
                state = self.link[state]

    @classmethod
    def of(cls, items: list[tuple[str, np.ndarray]], window: int = WINDOW_WORDS) -> Automaton:
        """From (item id, word hashes) pairs."""
        items = [(name, hashes) for name, hashes in items if len(hashes)]
        made = cls(window, np.unique(np.concatenate([h for _, h in items])) if items else np.zeros(0, np.uint64))
        made.shortest = min([window, *(len(h) for _, h in items)])
        numbered = [(name, np.searchsorted(made.vocabulary, h).tolist()) for name, h in items]
        for _, words in numbered:
            last = 0
            for word in words:
                last = made._extend(last, word)
        for name, words in numbered:
            for place, state, matched in made.read(words):
                if matched == window:
                    made.items.setdefault(state, set()).add(name)
                elif len(words) < window and place == len(words) - 1:
                    made.short.setdefault(state, (matched, set()))[1].add(name)
        return made

    def scan(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """Windows in a block of texts, as word numbers of the block; none reaches over two texts."""
        if not len(self.vocabulary) or not len(words.hash):
            return
        number = np.searchsorted(self.vocabulary, words.hash)
        number[number == len(self.vocabulary)] = 0
        known = self.vocabulary[number] == words.hash
        edge = np.zeros(len(known) + 1, bool)
        edge[words.first] = True
        edge[0] = edge[-1] = True
        edge[1:-1] |= known[1:] != known[:-1]
        cuts = np.flatnonzero(edge)
        runs = np.flatnonzero(known[cuts[:-1]] & (np.diff(cuts) >= self.shortest))
        for a, b in zip(cuts[runs].tolist(), cuts[runs + 1].tolist(), strict=True):
            for first, last, items in self.windows(number[a:b].tolist()):
                yield a + first, a + last, items


class Packed:
    """A stored automaton, unpacked once in each Python worker that uses it."""

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def automaton(self) -> Automaton:
        return pickle.loads(zlib.decompress(self.data))


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A packed automaton for each block of items; the rows of a block follow each other."""
    splitter, block, items = Splitter(NOT_ALPHANUMERIC), None, []

    def packed() -> pa.RecordBatch:
        data = zlib.compress(pickle.dumps(Automaton.of(items)), 1)
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([data], pa.binary())], names=["block", "automaton"])

    for b in batches:
        numbers, names = b.column(0).to_pylist(), strings(b.column(1))
        for row, data, offsets in text_blocks(b.column(2)):
            words = splitter.split(data, offsets)
            for k in range(len(offsets) - 1):
                if items and numbers[row + k] != block:
                    yield packed()
                    items = []
                block = numbers[row + k]
                items.append((names[row + k], words.hash[words.first[k]: words.first[k + 1]]))
    if items:
        yield packed()


def automata(items: DataFrame, item_id: str = "item_id", text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The stored table ``(block, automaton)`` of the test items; a NULL id reads as the empty text."""
    ready(items.sparkSession)
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item_id"), F.col(text).alias("text")).where("text <> ''").distinct()
    words = items.select(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    count = -(-words // block_words) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count)).cast("int")
    dealt = items.select(block.alias("block"), "item_id", "text").repartition(count, "block").sortWithinPartitions("block")
    return stored(dealt.mapInArrow(_build, "block int, automaton binary"), "benchmark-automata")


Find = Callable[[Words, pa.Array | None], Iterator[tuple[int, int, set[str]]]]
_LEAKS = "__leaks_of_text"


def _recorded(words: Words, leaks: pa.Array) -> Iterator[tuple[int, int, set[str]]]:
    """Windows in a block of texts, taken from what earlier passes found in each."""
    for first, found in zip(words.first.tolist(), leaks.to_pylist(), strict=False):
        for leak in found or ():
            yield first + leak["first"], first + leak["last"], set(leak["items"])


def _leaks(docs: DataFrame, text: str, find: Find) -> DataFrame:
    """``(digest, leaks)`` of the texts with any leak; the first span of a text carries all its items."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(NOT_ALPHANUMERIC)
        for b in batches:
            leaks: dict[str, list[dict]] = {}
            for row, data, offsets in text_blocks(b.column(1)):
                words = splitter.split(data, offsets)
                found: dict[int, list[tuple[int, int, set[str]]]] = {}
                for window in find(words, None):
                    found.setdefault(int(np.searchsorted(words.first, window[0], "right")) - 1, []).append(window)
                for at, windows in found.items():
                    spans = [{"first": f - int(words.first[at]), "last": t - int(words.first[at]), "items": []} for f, t in merged(w[:2] for w in windows)]
                    spans[0]["items"] = sorted(set().union(*(w[2] for w in windows)))
                    leaks[b.column(0)[row + at].as_py()] = spans
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("items", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays([pa.array(list(leaks), pa.string()), pa.array(list(leaks.values()), kind)], names=["digest", "leaks"])

    found = docs.select(F.sha2(text, 256), text).mapInArrow(run, "digest string, leaks array<struct<first: long, last: long, items: array<string>>>")
    return found.dropDuplicates(["digest"])


def _searched(docs: DataFrame, blocks: DataFrame, text: str) -> tuple[DataFrame, Find]:
    """The documents, last of all columns what is known of their leaks, and how to find the windows in them."""
    sc, numbers = docs.sparkSession.sparkContext, [r[0] for r in blocks.select("block").collect()]

    def finder(number: int) -> Find:
        packed = sc.broadcast(Packed(bytes(blocks.where(F.col("block") == number).first()["automaton"])))
        return lambda words, _: packed.value.automaton.scan(words)

    if len(numbers) < 2:
        return docs.withColumn(_LEAKS, F.lit(None).cast("string")), finder(numbers[0]) if numbers else lambda words, _: iter(())
    found = [stored(_leaks(docs, text, finder(n)), "benchmark-leaks") for n in numbers]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionByName(more)
    leaks = leaks.groupBy("digest").agg(F.flatten(F.collect_list("leaks")).alias(_LEAKS))  # one row a block at most
    key = "__digest_of_text"
    return docs.withColumn(key, F.sha2(text, 256)).join(leaks.withColumnRenamed("digest", key), key, "left").select(*docs.columns, _LEAKS), _recorded


def merged(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Overlapping or touching [first, last] ranges as one."""
    out: list[list[int]] = []
    for first, last in sorted(windows):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def contamination(docs: DataFrame, blocks: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_hit, items)``: words, words inside any leaked window, and the items' ids."""
    ready(docs.sparkSession)
    rows, find = _searched(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), blocks, "text")
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(NOT_ALPHANUMERIC)
        for b in batches:
            for row, data, offsets in text_blocks(b.column(1)):
                words = splitter.split(data, offsets)
                count = len(offsets) - 1
                windows, found = [], [set() for _ in range(count)]
                for first, last, items in find(words, b.column(2)[row: row + count]):
                    windows.append((first, last))
                    found[int(np.searchsorted(words.first, first, "right")) - 1] |= items
                hits = np.zeros(len(words.hash) + 1, np.int64)
                for first, last in merged(windows):
                    hits[first + 1: last + 2] = 1
                hits = np.cumsum(hits)
                yield batch(schema, [b.column(0)[row: row + count], np.diff(words.first), np.diff(hits[words.first]), [sorted(x) for x in found]])

    return rows.mapInArrow(run, "doc_id long, n_words long, n_hit long, items array<string>")


def without_leaks(docs: DataFrame, blocks: DataFrame, text: str = "text", max_coverage: float = 0.5) -> DataFrame:
    """``docs`` with every leaked span cut out of its text, in the same columns.

    A text of which leaks make up more than ``max_coverage`` of the words is dropped as a whole.  Texts
    without a leak, NULL and empty ones stay as they are.
    """
    ready(docs.sparkSession)
    place = docs.columns.index(text)
    rows, find = _searched(docs, blocks, text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(NOT_ALPHANUMERIC)
        for b in batches:
            leaks, b = b.column(b.num_columns - 1), b.select(list(range(b.num_columns - 1)))
            changed: dict[int, str | None] = {}
            for row, data, offsets in text_blocks(b.column(place)):
                words = splitter.split(data, offsets)
                cuts: dict[int, list[list[int]]] = {}
                for span in merged((f, t) for f, t, _ in find(words, leaks[row: row + len(offsets) - 1])):
                    while span:  # touching windows of two texts are merged: take them apart
                        at = int(np.searchsorted(words.first, span[0], "right")) - 1
                        end = min(span[1], int(words.first[at + 1]) - 1)
                        cuts.setdefault(at, []).append([span[0], end])
                        span = [end + 1, span[1]] if end < span[1] else None
                for at, spans in cuts.items():
                    leaked = sum(t - f + 1 for f, t in spans)
                    if leaked > max_coverage * (words.first[at + 1] - words.first[at]):
                        changed[row + at] = None
                        continue
                    parts, begin = [], offsets[at]
                    for f, t in spans:
                        parts.append(data[begin: words.start[f]].tobytes())
                        begin = words.end[t]
                    changed[row + at] = b"".join([*parts, data[begin: offsets[at + 1]].tobytes()]).decode()
            if changed:
                texts = b.column(place).to_pylist()
                for at, new in changed.items():
                    texts[at] = new
                b = b.set_column(place, b.schema.field(place), pa.array(texts, b.schema.field(place).type))
                dropped = np.ones(len(texts), bool)
                dropped[[at for at, new in changed.items() if new is None]] = False
                b = b.filter(pa.array(dropped))
            yield b

    return rows.mapInArrow(run, docs.schema)
