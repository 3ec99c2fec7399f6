"""Importance resampling of a corpus towards a target, with hashed word and word-pair features.

A batch's texts are joined with separators, so that one pass of a regular expression finds the words of all of them.
Each word and each pair of neighbours is hashed to one of a fixed number of buckets; a binary search in the texts'
places masks pairs that reach across two texts, and the rest are counted.  What the target and the corpus hold in each
bucket gives the bucket's gain.  A text's weight is the mean gain of its features, and adding noise that depends on the
text's id alone turns the highest sums into a weighted draw without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from tarmac.llm.tables import batch, ready, stored

BUCKETS = 10_000
SEPARATOR = b"\0"
_WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_COUNTS = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])


def features(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of each feature of a batch of texts, and each text's number of words."""
    parts = texts.fill_null("").cast(pa.binary()).to_pylist()
    ends = np.cumsum([len(p) + len(SEPARATOR) for p in parts])
    joined = SEPARATOR.join(parts).lower()  # of bytes, so A-Z only
    found = [m.span() for m in _WORD.finditer(joined)]
    words = [joined[a:b] for a, b in found]
    rows = np.searchsorted(ends, np.fromiter((a for a, _ in found), np.int64, len(found)), "right")
    single = [*map(crc32, words)]
    # A pair's hash goes on from that of its first word.
    double = np.fromiter(map(crc32, words[1:], map(crc32, repeat(b" "), single)), np.int64)
    inside = rows[1:] == rows[:-1]
    hashes = np.concatenate([np.array(single, np.int64), double[inside]])
    return hashes % buckets, np.concatenate([rows, rows[1:][inside]]), np.bincount(rows, minlength=len(parts))


def _count(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for b in batches:
        total += np.bincount(features(b.column(0), buckets)[0], minlength=buckets)
    held = np.flatnonzero(total)
    yield batch(_COUNTS, [held, total[held]])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, text: str = "text") -> np.ndarray:
    """Number of features that all texts together hold in each bucket; NULL texts have none."""
    ready(texts.sparkSession)
    parts = texts.select(text).mapInArrow(lambda batches: _count(batches, buckets), "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row a bucket
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket's smoothed log frequency in the target exceeds that in the corpus."""
    size, total, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (total + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(batches: Iterable[pa.RecordBatch], gain: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Batches with the last column, the text, replaced by its numbers of words and features and its weight."""
    for b in batches:
        buckets, rows, n_words = features(b.columns[-1], len(gain))
        n = np.bincount(rows, minlength=b.num_rows)
        sums = np.bincount(rows, gain[buckets], b.num_rows).astype(np.int64)  # whole numbers, exact in doubles
        columns = [*b.columns[:-1], *map(pa.array, (n_words, n, sums // np.maximum(n, 1)))]
        yield pa.RecordBatch.from_arrays(columns, names=[*b.schema.names[:-1], "n_words", "n_features", "weight"])


def weights(docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_features, weight`` of every row; a text without words, or NULL, weighs 0."""
    shared = ready(docs.sparkSession).sparkContext.broadcast(gain)
    docs = docs.select(key, text)
    added = [StructField(c, LongType()) for c in ("n_words", "n_features", "weight")]
    return docs.mapInArrow(lambda batches: _weigh(batches, shared.value), StructType([*docs.schema.fields[:1], *added]))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = 20,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the texts of at least ``least_words`` words, likelier the more they read like ``target``.

    Returns every row's ``key, n_words, n_features, weight, score`` and ``rank``, its place in the draw (NULL: not drawn).
    Ties go to the smaller key.  Rows that share a key are drawn on their own, with the same noise; a NULL key counts as
    an empty one.  NULL and empty texts have weight 0 and are too short to be drawn.  An empty target or corpus is fine.
    """
    rows = stored(weights(docs, gains(bucket_counts(docs, text=text), bucket_counts(target, text=text)), key, text), "weights")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = (rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))).cast("long"))
              .withColumn("fits", F.col("n_words") >= least_words))
    # Scores are whole thousandths of logarithms, so there are few different ones, however many rows share them.
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = (scored.where("fits").groupBy("score").agg(F.count("*").alias("n"))
              .select("score", F.lit(True).alias("fits"), F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before")))
    limit = rows.where(F.col("n_words") >= least_words).count() * percent // 100
    equals = Window.partitionBy("fits", "score").orderBy(key, "weight", "n_features")
    place = F.col("before") + F.row_number().over(equals)
    return (scored.join(F.broadcast(places), ["fits", "score"], "left").withColumn("place", place)
            .select(key, "n_words", "n_features", "weight", "score", F.when(F.col("place") <= limit, F.col("place")).alias("rank")))
