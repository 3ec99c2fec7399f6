"""Frequent phrases and their collocation strength, from suffix subtrees of bounded size.

All suffixes of a corpus, cut after a phrase's longest length, form a tree whose node totals are the phrases'
frequencies.  The tree is never built as a whole.  Counts of words, then of pairs, then of triples show which suffixes
can hold a frequent phrase and how far; only those become leaves, each with its number of occurrences.  The leaves are
split by their first words: prefixes share a group as long as its budget of leaves allows, and a prefix that is too
large on its own is extended by its next word.  Each group's subtree is then read from its sorted leaves, independently
of the others.

Words are told apart by 64-bit hashes of language and spelling.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.tables import batch, ready, stored
from tarmac.llm.words import Splitter, mix, text_blocks

LONGEST = 5
BLANKS = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase runs across them
FILTER_BITS = 1 << 26  # 8 MB, whatever the corpus holds; a filter that fills up only lets more suffixes through
GROUP_LEAVES = 1 << 20
TASK_LEAVES = 1 << 19
BLOCK_BYTES = 1 << 20
KEYS = [f"w{k}" for k in range(1, LONGEST + 1)]

_U = np.uint64
_WORDS = pa.schema([("id", pa.int64()), ("lang", pa.string()), ("n", pa.int64())])
_RUNS = pa.schema([("run", pa.int64()), ("n", pa.int64())])
_SPELLING = pa.schema([("id", pa.int64()), ("word", pa.string())])
_LEAVES = pa.schema([*((k, pa.int64()) for k in KEYS), ("n", pa.int64())])


@dataclass
class Block:
    """Words of some texts: ids, places in the lower-cased bytes, languages, and whether a phrase can go on after each."""
    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    langs: list[str]
    row: np.ndarray
    linked: np.ndarray


def _language_codes(langs: list[str]) -> np.ndarray:
    codes = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
    return np.array([codes[x] for x in langs], _U)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Blocks of batches of (lang, text)."""
    splitter = Splitter(BLANKS + BREAKS)
    is_break = np.zeros(256, bool)
    is_break[list(BREAKS)] = True
    for b in batches:
        langs = b.column(0).to_pylist()
        codes = _language_codes(langs)
        for first, data, offsets in text_blocks(b.column(1), BLOCK_BYTES):
            words = splitter.split(data, offsets)
            if not len(words.start):
                continue
            row = first + np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
            piece = np.cumsum(is_break[data], dtype=np.int32)[words.start]
            linked = np.zeros(len(row), bool)
            linked[:-1] = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
            yield Block(mix(words.hash ^ codes[row]), words.start, words.end, data, langs, row, linked)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words; id 0 stands for all words of a language."""
    for b in _blocks(batches):
        ids, at, counts = np.unique(b.ids, return_index=True, return_counts=True)
        totals = Counter()
        for row, n in enumerate(np.bincount(b.row).tolist()):
            totals[b.langs[row]] += n
        yield batch(_WORDS, [np.append(ids.view(np.int64), np.zeros(len(totals), np.int64)),
                             [*(b.langs[r] for r in b.row[at].tolist()), *totals], np.append(counts, [*totals.values()])])


def _spell(batches: Iterable[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spelling of the words in a filter, and of some others."""
    for b in _blocks(batches):
        at = np.flatnonzero(_has(wanted, b.ids))
        ids, first = np.unique(b.ids[at], return_index=True)
        at, text = at[first], b.data.tobytes().lower()
        words = [text[s:e] for s, e in zip(b.start[at].tolist(), b.end[at].tolist(), strict=True)]
        yield batch(_SPELLING, [ids.view(np.int64), pa.array(words, pa.binary()).cast(pa.string())])


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = (keys & _U(FILTER_BITS - 1)).astype(np.int64)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _ahead(values: np.ndarray, places: int = 1) -> np.ndarray:
    """Each place's value from some places further on; 0 at the end."""
    return np.append(values[places:], np.zeros(min(places, len(values)), values.dtype))


def _runs(b: Block, filters: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, two, and so on: keys by first word, and which may be frequent.

    The last runs are one word longer than those of the last filter, so only their parts are known to be frequent.
    """
    keys, alive = b.ids, np.ones(len(b.ids), bool)
    found = []
    for size, bits in enumerate(filters, 1):
        alive = alive & _has(bits, keys)
        found.append((keys, alive))
        # Keys of runs only serve filters; 40 bits of them keep the shuffle small.
        keys = mix(keys * _U(0x9E3779B97F4A7C15) + _ahead(b.ids, size)) >> _U(24)
        alive = alive & _ahead(alive) & b.linked
    return [*found, (keys, alive)]


def _count_runs(batches: Iterable[pa.RecordBatch], filters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for b in _blocks(batches):
        keys, alive = _runs(b, filters)[-1]
        runs, counts = np.unique(keys[alive], return_counts=True)
        yield batch(_RUNS, [runs.view(np.int64), counts])


def _added_up(parts: list[np.ndarray]) -> np.ndarray:
    """Rows of (hash of the leaf, its words, count), one for each leaf."""
    rows = np.concatenate(parts, axis=1)
    order = np.argsort(rows[0], kind="stable")
    _, first = np.unique(rows[0][order], return_index=True)
    return np.concatenate([rows[:-1, order[first]], np.add.reduceat(rows[-1:, order], first, axis=1)])


def _count_suffixes(batches: Iterable[pa.RecordBatch], filters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Suffixes that begin with a frequent pair, as far as each three words in a row are frequent; 0 fills up the rest.

    A task adds them up across its texts, and passes them on whenever there are more than ``TASK_LEAVES``.
    """
    held: list[np.ndarray] = []
    for b in _blocks(batches):
        _, (_, pairs), (_, triples), _ = _runs(b, filters)
        at = np.flatnonzero(pairs)
        if not len(at):
            continue
        going, columns = np.ones(len(at), bool), [b.ids[at], _ahead(b.ids)[at]]
        whole = mix(columns[0] * _U(0xD6E8FEB86659FD93) + columns[1])
        for k in range(2, LONGEST):
            going = going & _ahead(triples, k - 2)[at]
            columns.append(np.where(going, _ahead(b.ids, k)[at], _U(0)))
            whole = mix(whole * _U(0xD6E8FEB86659FD93) + columns[-1])
        held.append(_added_up([np.stack([whole, *columns, np.ones(len(at), _U)])]))
        if sum(part.shape[1] for part in held) > TASK_LEAVES:
            held = [_added_up(held)]
            if held[0].shape[1] > TASK_LEAVES // 2:
                yield batch(_LEAVES, held.pop()[1:].view(np.int64))
    if held:
        yield batch(_LEAVES, _added_up(held)[1:].view(np.int64))


def _filter_of(keys: DataFrame) -> np.ndarray:
    """Bit map of fixed size over the hashes in the only column of ``keys``."""
    slot = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, content in parts.collect():
        bits[(part - 1) * 4096: part * 4096] = np.frombuffer(content, np.uint8)
    return bits


def _mapped(docs: DataFrame, task: Callable, schema: pa.Schema) -> DataFrame:
    types = {pa.int64(): "bigint", pa.string(): "string"}
    return docs.mapInArrow(task, ", ".join(f"{f.name} {types[f.type]}" for f in schema))


def _suffixes(texts: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """Counts of suffixes, in parts that are still to be added up.

    Nearly every part of a large corpus holds nearly every frequent phrase.  There are only as many tasks as run at a time,
    so that a phrase is reported once by each of them and not once for every part of the files.
    """
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(filters)
    return _mapped(texts.coalesce(spark.sparkContext.defaultParallelism), lambda batches: _count_suffixes(batches, known.value), _LEAVES)


def _grouped(leaves: DataFrame, group_leaves: int) -> DataFrame:
    """``leaves`` with ``root``, the length of the prefix that decides their group, and ``tree``, the group."""
    out = leaves.withColumn("root", F.lit(2))
    for size in range(2, LONGEST - 1):
        # A prefix is crowded with more than ``group_leaves`` leaves, so there are few of them.
        crowded = (out.where(F.col("root") == size).groupBy(*KEYS[:size]).count()
                   .where(F.col("count") > group_leaves).select(*KEYS[:size], F.lit(1).alias("extended")))
        out = (out.join(F.broadcast(crowded), KEYS[:size], "left")
               .withColumn("root", F.col("root") + F.coalesce("extended", F.lit(0))).drop("extended"))
    trees = 1 + 2 * leaves.count() // group_leaves
    prefix = F.slice(F.array(*KEYS), F.lit(1), F.col("root"))
    return out.withColumn("tree", F.pmod(F.xxhash64(prefix), F.lit(trees))).select(*KEYS, "n", "root", "tree")


def _read_subtrees(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Node totals of sorted leaves.

    A node at either end of a batch, or above its group's prefix, may go on elsewhere; it is returned whatever its
    total, and the parts are added up later.
    """
    for b in batches:
        if not b.num_rows:
            continue
        keys = np.stack([b.column(k).to_numpy() for k in KEYS])
        totals, root = b.column("n").to_numpy(), b.column("root").to_numpy()
        changed = np.zeros(b.num_rows, bool)
        changed[0] = True
        changed[1:] |= keys[0, 1:] != keys[0, :-1]
        for size in range(2, LONGEST + 1):
            changed[1:] |= keys[size - 1, 1:] != keys[size - 1, :-1]
            first = np.flatnonzero(changed)
            sums = np.add.reduceat(totals, first)
            keep = (sums >= least) | (root[first] > size)
            keep[[0, -1]] = True
            keep &= keys[size - 1, first] != 0
            node = keys[:, first[keep]]
            node[size:] = 0
            yield batch(_LEAVES, [*node, sums[keep]])


@dataclass
class Counts:
    """Frequent words (id, lang, n), frequent phrases of two words and more (words: array of ids, n), and each language's words (lang, n)."""
    words: DataFrame
    phrases: DataFrame
    languages: DataFrame


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def phrase_counts(docs: DataFrame, least: int = 100, group_leaves: int = GROUP_LEAVES) -> Counts:
    """Number of occurrences of every word and phrase of up to five words that occurs ``least`` times.

    ``docs`` has ``text`` and ``lang``; each language (NULL: ``und``) counts on its own.  A-Z are lower-cased.  Texts are
    split at punctuation marks and line ends, which no phrase crosses, and then at blanks and tabs.  Overlapping
    occurrences all count.  NULL and empty texts have no words; repeated rows count each time.
    """
    spark, texts = ready(docs.sparkSession), _texts(docs)
    frequent = F.col("n") >= least
    counted = stored(_mapped(texts, _count_words, _WORDS).groupBy("id", "lang").agg(F.sum("n").alias("n"))
                     .where(frequent | (F.col("id") == 0)), "words")
    words = counted.where(frequent & (F.col("id") != 0))
    filters = [_filter_of(words.select("id"))]
    for _ in ("pairs", "triples"):
        known = spark.sparkContext.broadcast(filters)
        runs = _mapped(texts, lambda batches, known=known: _count_runs(batches, known.value), _RUNS)
        filters = [*filters, _filter_of(runs.groupBy("run").agg(F.sum("n").alias("n")).where(frequent).select("run"))]
    leaves = stored(_suffixes(texts, filters).groupBy(*KEYS).agg(F.sum("n").alias("n")), "leaves")
    trees = _grouped(leaves, group_leaves).repartition("tree").sortWithinPartitions(*KEYS)
    nodes = _mapped(trees, lambda batches: _read_subtrees(batches, least), _LEAVES).groupBy(*KEYS).agg(F.sum("n").alias("n"))
    phrases = nodes.where(frequent).select(F.filter(F.array(*KEYS), lambda x: x != 0).alias("words"), "n")
    return Counts(words, stored(phrases, "phrases"), counted.where("id = 0").select("lang", "n"))


def _whole(*factors: Column) -> Column:
    """Exact product of whole numbers beyond 64 bits."""
    return reduce(lambda a, b: a * b, [f.cast("decimal(19,0)") for f in factors])


def collocations(docs: DataFrame, least: int = 100, longest_list: int = 2000) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut after each of its words but the last; the parts occur ``l`` and ``r`` times, the
    language has ``n`` words, and the cut's score is ``floor(1000 * a * n / (l * r))``.  The lowest score counts, of equal
    ones that of the earliest cut.  A phrase that never occurs outside a longer one is left out.  Of each language the
    first ``longest_list`` are returned by score, then ``a``, both falling, then phrase.  See :func:`phrase_counts` for what
    counts as a phrase; a corpus without frequent phrases gives an empty table.
    """
    counts = phrase_counts(docs, least)
    phrases, size = counts.phrases, F.size("words")
    known = phrases.unionByName(counts.words.select(F.array("id").alias("words"), "n"))
    inner = phrases.where(size > 2).select(
        F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "n").distinct()
    open_ = phrases.join(inner, ["words", "n"], "left_anti")
    first = counts.words.select(F.col("id").alias("first"), "lang").join(counts.languages, "lang")
    cuts = (open_.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .withColumns({"left": F.slice("words", F.lit(1), F.col("cut")), "right": F.slice("words", F.col("cut") + 1, size - F.col("cut"))})
            .join(known.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
            .join(known.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
            .withColumn("first", F.col("words")[0]).join(first, "first"))
    top, bottom = _whole(F.lit(1000) * F.col("a"), F.col("n")), _whole(F.col("l"), F.col("r"))
    scored = (cuts.withColumns({"top": top, "bottom": bottom}).withColumn("score", F.expr("top div bottom"))
              .groupBy("words", "lang", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("words", "lang", "a", "n", "best.score", "best.l", "best.r"))
    # Spelling decides only between equals, so the words are looked up after all weaker phrases are gone.
    strength = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    listed = stored(scored.withColumn("place", F.rank().over(strength)).where(F.col("place") <= longest_list).drop("place"), "collocations")
    parts = listed.select("words", F.posexplode("words").alias("place", "id"))
    wanted = docs.sparkSession.sparkContext.broadcast(_filter_of(parts.select("id")))
    spelling = _mapped(_texts(docs), lambda batches: _spell(batches, wanted.value), _SPELLING).dropDuplicates(["id"])
    spelled = (parts.join(spelling, "id")
               .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("parts")))
    named = listed.join(spelled, "words").withColumn("phrase", F.array_join(F.col("parts.word"), " "))
    order = strength.orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= longest_list)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
