"""Quality rules: surface statistics and a hashed n-gram likelihood ratio for every document.

Words and word pairs are hashed into a fixed number of slots.  Two multinomials are learned, one from a
bounded sample of trusted documents and one from the whole corpus; a document's score is the mean log
ratio of the two over its n-grams, so length doesn't matter.  A document is kept if its score reaches a
fixed threshold, with an allowance for the noise of short texts, and no surface rule fails.

NULL, empty and wordless texts have zero counts, score 0 and fail the rule on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import batch, id_numbers, ready, strings
from tarmac.llm.words import SPACES, Splitter, Words, text_blocks, windows

SLOT_BITS = 14
WINDOW_WORDS = 5
MAX_TARGET_DOCS = 20_000
MIN_SCORE = -0.06      # mean log ratio below which a document is unlike the trusted ones
NOISE = 1.0            # standard errors that a short text's score may fall below it
SYMBOLS = b"#*$%&|<>"
_SPACE_CHARS = SPACES.decode()

REPORT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "score double, base_failed boolean, kept boolean")


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each word and of each pair that starts at it, and whether that pair lies in one text."""
    pairs = np.append(windows(words.hash, 2), np.uint64(0))[: len(words.hash)]
    inside = np.ones(len(words.hash), bool)
    inside[words.first[1:][words.first[1:] > 0] - 1] = False
    return (np.stack([words.hash, pairs]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), inside


def ratios(docs: DataFrame, target_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
           max_target_docs: int = MAX_TARGET_DOCS) -> np.ndarray:
    """Log ratio of each slot between the trusted and the raw multinomial.

    ``target_ids`` names trusted documents in a column ``doc_id``; of these the ``max_target_docs`` with
    the smallest hash are used.  The raw counts cover every row of ``docs``.
    """
    ready(docs.sparkSession)
    chosen = target_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target_docs)
    ids = np.sort(chosen.toArrow()["doc_id"].to_numpy())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, counts = Splitter(fold=False), np.zeros((2, 1 << SLOT_BITS), np.int64)
        for b in batches:
            trusted = np.isin(id_numbers(b.column(0)), ids)
            for row, data, offsets in text_blocks(b.column(1)):
                words = splitter.split(data, offsets)
                (single, pair), inside = _slots(words)
                good = np.repeat(trusted[row: row + len(offsets) - 1], np.diff(words.first))
                for k, rows in ((0, slice(None)), (1, good)):
                    counts[k] += np.bincount(single[rows], minlength=1 << SLOT_BITS)
                    counts[k] += np.bincount(pair[rows][inside[rows]], minlength=1 << SLOT_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << SLOT_BITS)), pa.array(counts[0]), pa.array(counts[1])],
                                         names=["slot", "raw", "target"])

    total = (docs.select(F.col(doc_id).cast("long"), text).mapInArrow(count, "slot long, raw long, target long")
             .groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    if not len(total) or not len(ids):
        return np.zeros(1 << SLOT_BITS)
    raw, target = np.ones(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    raw[total["slot"].to_numpy()] += total["raw"].to_numpy()
    target[total["slot"].to_numpy()] = total["target"].to_numpy()
    share = raw / raw.sum()
    prior = len(raw)  # as many n-grams as slots, spread like the corpus
    return np.log((target + prior * share) / (target.sum() + prior) / share)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def repeated(words: Words, size: int = WINDOW_WORDS) -> np.ndarray:
    """Per row, the words inside windows that occur at least twice in the row."""
    runs = windows(words.hash, size)
    if not len(runs):
        return np.zeros(len(words.first) - 1, np.int64)
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    place = np.flatnonzero(row[: len(runs)] == row[size - 1:])
    keys = runs[place] + row[place].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.sort(keys)
    again = place[np.isin(keys, order[1:][order[1:] == order[:-1]])]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + size, -1)
    return _sums(np.cumsum(cover[:-1]) > 0, words.first)


def repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(_SPACE_CHARS)]
    return len(lines) - len(set(lines))


def quality(docs: DataFrame, ratio: np.ndarray, doc_id: str = "doc_id", text: str = "text",
            min_score: float = MIN_SCORE, noise: float = NOISE) -> DataFrame:
    """Counts, score and verdict of every row, as in ``REPORT``."""
    ready(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                        ("score", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    spread = float(ratio.std()) if len(ratio) else 0.0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(fold=False)
        for b in batches:
            lines = np.array([repeated_lines(t) for t in strings(b.column(1))], np.int64)
            for row, data, offsets in text_blocks(b.column(1)):
                words = splitter.split(data, offsets)
                n = np.diff(words.first)
                (single, pair), inside = _slots(words)
                grams = _sums(1 + inside.astype(np.int64), words.first)
                score = _sums(ratio[single] + ratio[pair] * inside, words.first) / np.maximum(grams, 1)
                again = repeated(words)
                failed = (n < 10) | (100 * again > 20 * n)
                kept = ~failed & (score >= min_score - noise * spread / np.sqrt(np.maximum(grams, 1)))
                yield batch(schema, [b.column(0)[row: row + len(n)], n, _sums(splitter.is_word[data] & (data & 0xC0 != 0x80), offsets),
                                     _sums(symbol[data], offsets), lines[row: row + len(n)], again, score, failed, kept])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, REPORT)
