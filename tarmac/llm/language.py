"""Language identification by rank-order profiles.

A language's profile ranks its most frequent letter n-grams (one to three letters, words padded by a
blank).  A text's own most frequent n-grams are ranked the same way; its distance to a language is the
sum over them of how far each is out of place, with a fixed penalty for n-grams the profile lacks.  The
nearest profile wins, the alphabetically first one on ties.

A text that is NULL or has no letter gets the language ``und`` and the score 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import batch, ready, strings

PROFILE_SIZE = 400
UNKNOWN = "und"


@lru_cache
def _letters() -> np.ndarray:
    """Code point -> its lower-case letter's code point, or 0 if it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.int64)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters, as numbers, with their counts."""
    points = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not points.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.concatenate([[0], points, [0]])
    points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]  # one blank between words
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    grams = np.concatenate([points[points != 0], pairs | 1 << 42, triples[points[1:-1] != 0] ^ -1 << 63])
    grams.sort()
    edges = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]]))
    return grams[edges[:-1]], np.diff(edges)


def top(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order; ties go to the smaller number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Learn each language's ranked n-grams from every row of ``docs`` with a language."""
    ready(docs.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
            for t, name in zip(strings(b.column(0)), b.column(1).to_pylist(), strict=True):
                found[name].append(ngrams(t))
            for name, pairs in found.items():
                grams, where = np.unique(np.concatenate([g for g, _ in pairs]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([c for _, c in pairs]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                                 names=["lang", "gram", "n"])

    counts = (docs.where(F.col(lang).isNotNull()).select(text, lang).mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    ranked = counts.selectExpr("lang", "gram", "n", "row_number() over (partition by lang order by n desc, gram) as place").where(F.col("place") <= size)
    out: dict[str, list[int]] = defaultdict(list)
    for name, gram in ranked.orderBy("lang", "place").select("lang", "gram").toLocalIterator():
        out[name].append(gram)
    return {name: np.array(grams, np.int64) for name, grams in out.items()}


class Ranker:
    """Distance of a text to every profile at once."""

    def __init__(self, learned: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.names, self.size = sorted(learned), size
        self.grams = np.unique(np.concatenate([learned[n] for n in self.names])) if learned else np.zeros(0, np.int64)
        self.place = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)  # the last row: in no profile
        for k, name in enumerate(self.names):
            self.place[np.searchsorted(self.grams, learned[name]), k] = np.arange(len(learned[name]))

    def predict(self, text: str) -> tuple[str, float]:
        own = top(*ngrams(text), self.size)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[(at < len(self.grams)) & (self.grams[np.minimum(at, len(self.grams) - 1)] != own)] = len(self.grams)
        place = self.place[at]
        distance = np.where(place < 0, self.size, np.abs(place - np.arange(len(own))[:, None])).sum(0)
        best = int(distance.argmin())
        near = 1 - distance / (self.size * len(own))
        return self.names[best], float(near[best] / total) if (total := near.sum()) > 0 else 1 / len(self.names)


def identify(docs: DataFrame, learned: dict[str, np.ndarray], doc_id: str = "doc_id", text: str = "text",
             size: int = PROFILE_SIZE) -> DataFrame:
    """``(doc_id, lang_pred, score)``; the score is the share of the nearest profile in all closeness, 0 to 1."""
    ready(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker = Ranker(learned, size)
        for b in batches:
            found = [ranker.predict(t) for t in strings(b.column(1))]
            yield batch(schema, [b.column(0), [n for n, _ in found], [s for _, s in found]])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str | Column = "doc_id", folds: int = 5) -> Column:
    """Whether a row belongs to the test fold: crc32 of its id as text, modulo ``folds``, is 0."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds == 0
