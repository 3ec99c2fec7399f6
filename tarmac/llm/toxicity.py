"""Toxic passages by maximum-scoring segments over word log-odds.

From a bounded sample of labelled documents every word, and every four-letter word beginning, gets the
log-odds of toxic against clean documents under a Dirichlet prior, lowered by its uncertainty.  A beginning
speaks for the words too rare to have evidence of their own.  In a text each remaining toxic word scores
its log-odds and each other word a small loss; one linear scan finds all maximal-scoring segments.  The
chance of such a segment in clean text follows from extreme-value statistics: with scale ``rate``, a text of
n words holds ``n * exp(-rate * score)`` of them by chance.  A text's score is the probability that its best
combination of segments isn't chance.

NULL, empty and wordless texts score 0 and are not toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import batch, ready, stored
from tarmac.llm.words import NOT_ALPHANUMERIC, Splitter, Words, mix, text_blocks

MAX_TRAINING_DOCS = 20_000
LOSS = 0.5             # what each word without evidence takes from a segment
CERTAINTY = 1.64       # standard errors taken off the log-odds
PREFIX_CHARS = 4
MIN_EVIDENCE = 14.0    # log likelihood ratio that a feature needs, about what chance reaches once in a million


def segments(places: list[int], gains: list[float], loss: float = LOSS) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first place, last place, score), in one pass.

    ``places`` are the positions with a gain, in order; every other position loses ``loss``.
    """
    found: list[tuple[int, int, float, float]] = []  # with the running total before and after
    total, last = 0.0, -1
    for place, gain in zip(places, gains, strict=True):
        total -= loss * (place - last - 1)
        new = (place, place, total, total := total + gain)
        last = place
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= new[2]:
                k -= 1
            if k < 0 or found[k][3] >= new[3]:
                found.append(new)
                break
            new = (found[k][0], new[1], found[k][2], new[3])
            del found[k:]
    return [(a, b, after - before) for a, b, before, after in found]


def _features(splitter: Splitter, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and of their beginnings."""
    if not len(words.start):
        return words.hash, words.hash
    chars = np.flatnonzero(data & 0xC0 != 0x80)
    at = np.searchsorted(chars, words.start) + PREFIX_CHARS
    end = np.where(at < len(chars), chars[np.minimum(at, len(chars) - 1)], len(data))
    return words.hash, ~splitter.hashes(data, words.start, np.minimum(words.end, end))


@dataclass
class Lexicon:
    """Sorted feature hashes with their gain; ``rate`` scales scores to chance in clean text."""
    features: np.ndarray
    gains: np.ndarray
    rate: float

    def gain(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.features):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return np.where(self.features[at] == hashes, self.gains[at], 0.0)


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clean and toxic documents that have each feature."""
    splitter = Splitter(NOT_ALPHANUMERIC)
    for b in batches:
        label, found = b.column(1).to_pylist(), ([], [])
        for row, data, offsets in text_blocks(b.column(0)):
            words = splitter.split(data, offsets)
            whole, begin = _features(splitter, data, words)
            for k, (f, t) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                found[label[row + k]].append(np.unique(np.concatenate([whole[f:t], begin[f:t]])))
        for k in (0, 1):
            if found[k]:
                features, n = np.unique(np.concatenate(found[k]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(features.astype(np.int64)), pa.array(n * (1 - k)), pa.array(n * k)],
                                                 names=["feature", "clean", "toxic"])


def _uses(batches: Iterable[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each use of a wanted feature: the word, the words around it and the document's label."""
    splitter = Splitter(NOT_ALPHANUMERIC)
    for b in batches:
        label = b.column(1).to_numpy()
        for row, data, offsets in text_blocks(b.column(0)):
            words = splitter.split(data, offsets)
            beside = np.concatenate([np.zeros(1, np.uint64), words.hash, np.zeros(1, np.uint64)])
            before, after = beside[:-2].copy(), beside[2:].copy()
            before[words.first[:-1][words.first[:-1] < len(before)]] = 0
            after[words.first[1:][words.first[1:] > 0] - 1] = 0
            around = mix(before * np.uint64(3) + after)
            owner = np.repeat(label[row: row + len(offsets) - 1], np.diff(words.first))
            for features, begins in zip(_features(splitter, data, words), (False, True), strict=True):
                at = np.flatnonzero(np.isin(features, wanted))
                columns = [c[at].astype(np.int64) for c in (features, words.hash, around, owner)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([begins] * len(at), pa.bool_())],
                                                 names=["feature", "word", "around", "label", "begins"])


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          max_training_docs: int = MAX_TRAINING_DOCS, loss: float = LOSS) -> Lexicon:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1; NULLs are left out).

    At most ``max_training_docs`` labelled documents are read, those with the smallest hashes.  Copies of one
    document are no further evidence: uses of a word between the same two words count once.
    """
    ready(docs.sparkSession)
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_docs))
    sample = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
                    "toxicity-sample")
    n_clean, n_toxic = (sample.where(F.col("toxic") == k).count() for k in (0, 1))
    share = n_toxic / max(1, n_toxic + n_clean)
    evidence = (f"toxic * ln((toxic + 1e-9) / (toxic + clean) / {share + 1e-9}D)"
                f" + clean * ln((clean + 1e-9) / (toxic + clean) / {1 - share + 1e-9}D)")
    likely = F.expr(f"toxic > {share} * (toxic + clean) and {evidence} >= {MIN_EVIDENCE}")
    counts = (sample.mapInArrow(_document_counts, "feature long, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(likely))
    counts = stored(counts, "toxicity-features")
    wanted = counts.select("feature").toArrow()["feature"].to_numpy().astype(np.uint64)

    # Under a symmetric prior of half a document.
    odds = f"ln((toxic + 0.5D) / ({n_toxic} + 0.5D)) - ln((clean + 0.5D) / ({n_clean} + 0.5D))"
    error = "sqrt(1 / (toxic + 0.5D) + 1 / (clean + 0.5D))"
    uses = sample.mapInArrow(lambda b: _uses(b, wanted), "feature long, word long, around long, label long, begins boolean").distinct()
    # A beginning counts its different words, so that one frequent word doesn't speak for all others.
    types = [F.countDistinct(F.when(F.col("label") == k, F.col("word"))) for k in (1, 0)]
    per_use = (uses.groupBy("feature", "begins").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"), types[0].alias("tw"), types[1].alias("cw"))
               .selectExpr("feature", "if(begins, tw, t) as t", "if(begins, cw, c) as c"))
    # A feature must make toxic likelier than not by itself, with a margin of two.
    least = max(2 * loss, float(np.log(2 * (n_clean + 1) / (n_toxic + 1))))
    found = (per_use.join(counts, "feature").withColumn("toxic", F.least("toxic", "t")).withColumn("clean", F.least("clean", "c"))
             .where(likely)
             .selectExpr("feature", "clean", f"{odds} - {CERTAINTY} * {error} as gain").where(F.col("gain") > least).toArrow())
    features, gains = found["feature"].to_numpy().astype(np.uint64), found["gain"].to_numpy()
    order = np.argsort(features)
    # In clean text a toxic feature is met about this often per document and word.
    chance = (found["clean"].to_numpy().sum() + 0.5) / max(1, n_clean) / 100
    rate = float(np.log(1 / min(0.5, chance)) / np.median(gains)) if len(gains) else 1.0
    return Lexicon(features[order], gains[order], rate)


def score_text(places: list[int], gains: list[float], n_words: int, rate: float, loss: float = LOSS) -> float:
    """How likely it is that the segments of a text of ``n_words`` words aren't chance; 0 without any.

    Segments that chance alone doesn't explain add up.  Where it explains them all, the best one still ranks the text,
    below all texts with more than that.
    """
    surprise = [rate * s - float(np.log(n_words)) for _, _, s in segments(places, gains, loss)]
    if not surprise:
        return 0.0
    beyond = sum(s for s in surprise if s > 0)
    return float(np.exp(-np.exp(-beyond)) if beyond else np.exp(-1) / (1 - max(surprise)))


def _scored(column: pa.Array, lexicon: Lexicon, loss: float) -> tuple[np.ndarray, list[list[dict]]]:
    """Score and passages of each text of a column."""
    splitter, scores, passages = Splitter(NOT_ALPHANUMERIC), np.zeros(len(column)), [[] for _ in range(len(column))]
    for row, data, offsets in text_blocks(column):
        words = splitter.split(data, offsets)
        whole, begin = _features(splitter, data, words)
        gain = np.maximum(lexicon.gain(whole), lexicon.gain(begin))
        at = np.flatnonzero(gain)
        cuts = np.searchsorted(at, words.first)
        for k in np.flatnonzero(np.diff(cuts)):
            mine, first = at[cuts[k]: cuts[k + 1]], int(words.first[k])
            places, gains = (mine - first).tolist(), gain[mine].tolist()
            scores[row + k] = score_text(places, gains, int(words.first[k + 1]) - first, lexicon.rate, loss)
            passages[row + k] = [{"start": int(words.start[first + f] - offsets[k]), "end": int(words.end[first + t] - offsets[k]), "score": s}
                                 for f, t, s in segments(places, gains, loss)]
    return scores, passages


def toxicity(docs: DataFrame, lexicon: Lexicon, doc_id: str = "doc_id", text: str = "text", loss: float = LOSS) -> DataFrame:
    """``(doc_id, score, predicted, passages)``: score 0 to 1, predicted 1 from 0.5 on.

    ``passages`` lists the segments as byte ranges of the UTF-8 text with their score.
    """
    ready(docs.sparkSession)
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32()), ("passages", pa.list_(passage))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores, passages = _scored(b.column(1), lexicon, loss)
            yield batch(schema, [b.column(0), scores, (scores >= 0.5).astype(np.int32), passages])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
        run, "doc_id long, score double, predicted int, passages array<struct<start: long, end: long, score: double>>")


def without_toxic(docs: DataFrame, lexicon: Lexicon, text: str = "text", loss: float = LOSS) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, unchanged."""
    ready(docs.sparkSession)
    place = docs.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(_scored(b.column(place), lexicon, loss)[0] < 0.5))

    return docs.mapInArrow(run, docs.schema)
