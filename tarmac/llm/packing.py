"""Packing tokenized documents into sequences of fixed length, planned on the histogram of their lengths.

How many documents a length has is all that a plan needs, so planning takes the same effort for any number of them.
Patterns are sets of two or three lengths that fill a sequence exactly.  Non-negative least squares finds how often
to repeat each pattern so that together they use up the histogram; the repeats are rounded down, and what is left is packed
best fit first, still length by length.  Spark then numbers the documents of each length and looks up their places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from tarmac.llm.bpe import Vocabulary
from tarmac.llm.tables import ready, stored, strings

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Pattern = tuple[tuple[int, int], ...]  # (length, copies) in the order in which they lie in a sequence


def patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All sets of two or three of ``lengths`` that add up to ``size``, ascending; 0 stands for no third document."""
    held = np.zeros(size + 1, bool)
    held[lengths] = held[0] = True
    held[size] = False
    found = []
    for first in np.flatnonzero(held):
        second = np.arange(max(first, 1), (size - first) // 2 + 1)
        second = second[held[second] & held[size - first - second]]
        found.append(np.stack([np.full(len(second), first), second, size - first - second], 1))
    return np.concatenate(found)


def repeats(histogram: np.ndarray, sets: np.ndarray, rounds: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Patterns in use and how often, as non-negative least squares over the histogram.

    An active-set search: the patterns that most reduce what is left of the histogram enter together, as long as they
    have no length in common, and those whose repeats would turn negative leave again.
    """
    size = len(histogram) - 1
    active, x = np.zeros(0, np.int64), np.zeros(0)
    rest, goal = histogram.astype(float), max(0.5, 1e-4 * histogram.max())
    for _ in range(rounds):
        rest[0] = 0
        value = rest[sets].sum(1) / np.where(sets[:, 0] > 0, 3, 2)
        value[active] = 0
        taken, entering = np.zeros(size + 1, bool), []
        for p in np.argsort(-value, kind="stable")[:4 * size]:
            if value[p] <= goal:
                break
            if not taken[sets[p]].any():
                taken[sets[p][sets[p] > 0]] = True
                entering.append(p)
        if not entering:
            break
        active = np.append(active, entering)
        while True:
            uses = np.zeros((size + 1, len(active)))
            for column in sets[active].T:
                uses[column, np.arange(len(active))] += 1
            uses[0] = 0
            x = np.linalg.solve(uses.T @ uses + 1e-6 * np.eye(len(active)), uses.T @ histogram)
            if (x > 0).all():
                break
            active = active[x > 0]
        rest = histogram - uses @ x
    return sets[active], x


def _best_fit(histogram: np.ndarray, size: int) -> Counter[Pattern]:
    """Pack by falling length, each document where it leaves the least space; equal sequences are handled as one."""
    spaces: dict[int, Counter[Pattern]] = {size: Counter()}
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        while left:
            space = min(s for s, open_ in spaces.items() if s >= length and (open_ or s == size))
            copies = min(space // length, left)
            content, count = spaces[space].popitem() if spaces[space] else ((), left)
            used = min(count, left // copies)
            if count > used and content:
                spaces[space][content] += count - used
            spaces.setdefault(space - copies * length, Counter())[(*content, (length, copies))] += used
            left -= used * copies
    return sum(spaces.values(), Counter())


def plan(histogram: np.ndarray, size: int) -> Counter[Pattern]:
    """How often to use which pattern, so that the counts of ``histogram``, by length below ``size``, are used up.

    With few documents rounding down leaves most of them over, and best fit alone can need fewer sequences; then it is taken.
    """
    left, out = histogram.astype(np.int64), Counter()
    sets = patterns(np.flatnonzero(left), size)
    if len(sets):
        used, times = repeats(left, sets)
        for k in np.argsort(-times, kind="stable"):
            content = Counter(used[k][used[k] > 0].tolist())
            count = min(int(times[k]), *(left[length] // copies for length, copies in content.items()))
            if count > 0:
                out[tuple(sorted(content.items(), reverse=True))] += int(count)
                for length, copies in content.items():
                    left[length] -= count * copies
    return min(out + _best_fit(left, size), _best_fit(histogram, size), key=Counter.total)


def _slots(contents: Counter[Pattern]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(length, first and last number among its documents, first sequence, sequences, offset) of each part of a pattern."""
    numbers, sequence = Counter(), 0
    for content, count in contents.items():
        offset = 0
        for length, copies in content:
            yield length, numbers[length], numbers[length] + count * copies - 1, sequence, count, offset
            numbers[length] += count * copies
            offset += length * copies
        sequence += count


def pack(pieces: DataFrame, size: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence of ``size`` tokens that a piece goes to, and its place there.

    ``pieces`` has a column ``length`` of 1 to ``size``; its other columns are kept, repeated rows are packed each on their
    own.  Sequences are filled from 0 without gaps.  Only the histogram, of ``size`` rows at most, reaches the driver.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*[F.col(f"`{c}`") for c in names]).withColumns(
        {"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "pieces")
    counts = stored(rows.where(F.col(length) < size).groupBy(F.col(length).alias("_length"), "_task").agg(F.count("*").alias("_n")), "lengths")
    histogram = np.zeros(size + 1, np.int64)
    for value, n in counts.groupBy("_length").agg(F.sum("_n")).collect():
        histogram[value] = n
    schema = "_length bigint, _from bigint, _to bigint, _sequence bigint, _count bigint, _offset bigint"
    slots = spark.createDataFrame([*_slots(plan(histogram, size))], schema)
    # A document's number is its place among those of its length in its task, after those of the tasks before.
    tasks = Window.partitionBy("_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_length", "_task", F.coalesce(F.sum("_n").over(tasks), F.lit(0)).alias("_before"))
    short = (rows.where(F.col(length) < size).withColumn("_length", F.col(length).cast("long"))
             .withColumn("_place", F.row_number().over(Window.partitionBy("_length", "_task").orderBy("_row")) - 1)
             .join(before, ["_length", "_task"]).withColumn("_number", F.col("_before") + F.col("_place")))
    placed = short.join(F.broadcast(slots), "_length").where("_number between _from and _to")
    full = rows.where(F.col(length) == size).withColumns({"sequence_id": -1 - F.col("_row"), "offset": F.lit(0).cast("long")})
    part = F.col("_number") - F.col("_from")
    return placed.withColumns({"sequence_id": F.col("_sequence") + part % F.col("_count"),
                               "offset": F.col("_offset") + F.floor(part / F.col("_count")) * F.col("_length")}
                              ).select(*names, "sequence_id", "offset").unionByName(full.select(*names, "sequence_id", "offset"))


_encodings: dict[int, tiktoken.Encoding] = {}


def _encoding(vocabulary: tuple[dict[bytes, int], dict[str, int]]) -> tiktoken.Encoding:
    """One encoding for all tasks of a Python worker."""
    key = id(vocabulary)
    if key not in _encodings:
        _encodings.clear()
        ranks, special = vocabulary
        _encodings[key] = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[key]


def _cut(batches: Iterable[pa.RecordBatch], vocabulary: tuple, size: int, end: int) -> Iterator[pa.RecordBatch]:
    """Batches with the last column, the text, replaced by piece number, start, length and tokens, one row a piece."""
    encoding = _encoding(vocabulary)
    for b in batches:
        rows, piece, start, length, tokens = [], [], [], [], []
        for row, text in enumerate(strings(b.columns[-1])):
            ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), end).astype("<u4")
            first = len(ids) % size or size
            cuts = [0, *range(first, len(ids) + 1, size)]
            rows += [row] * (len(cuts) - 1)
            piece += range(len(cuts) - 1)
            start += cuts[:-1]
            length += np.diff(cuts).tolist()
            tokens += (ids[a:z].tobytes() for a, z in zip(cuts[:-1], cuts[1:], strict=True))
        kept = [c.take(pa.array(rows, pa.int64())) for c in b.columns[:-1]]
        added = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(tokens, pa.binary())]
        yield pa.RecordBatch.from_arrays([*kept, *added], names=[*b.schema.names[:-1], "piece", "start", "length", "tokens"])


def token_pieces(docs: DataFrame, file: str, size: int, end: int, text: str = "text") -> DataFrame:
    """Tokens of every document and the end mark, in pieces of at most ``size``; only the first piece may be shorter.

    ``file`` is a byte-level BPE tokenizer file that the driver can open.  ``text`` is replaced by ``piece`` (from 0),
    ``start`` (tokens before it), ``length`` and ``tokens`` (little-endian unsigned 32-bit integers); columns already named so
    are left out.  NULL and empty texts consist of the end mark.
    """
    vocabulary = Vocabulary(file)
    special = set(vocabulary.special.values())
    ranks = {token: i for i, token in vocabulary.tokens.items() if i not in special}
    shared = ready(docs.sparkSession).sparkContext.broadcast((ranks, vocabulary.special))
    added = [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("tokens", BinaryType())]
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, *(f.name for f in added))], text)
    return docs.mapInArrow(lambda batches: _cut(batches, shared.value, size, end), StructType([*docs.schema.fields[:-1], *added]))
