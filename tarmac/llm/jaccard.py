"""N-gram Jaccard join: texts that share most of their word n-grams, and the groups they form.

Two texts are linked when their sets of distinct five-word shingles have a Jaccard similarity of at
least 75 %.  The join is exact:

* **Rare-first prefix filter.**  Every set is ordered by one global order, rare shingles first; linked
  sets then share a shingle among the first ``n - ceil(0.75 n) + 1`` of each.  Only those prefixes are
  shuffled, keyed by shingle.  The order needs no exact counts: a table of fixed size ranks the shingles
  that repeat often, all others follow their hash.
* **Length and positional filters** drop pairs whose sizes or remaining shingles cannot reach the
  threshold, before any text is read; a **suffix filter** compares how the rest of both sets spreads
  over hash ranges before the sets themselves are compared.  A pair is compared once.
* **No pairs within a group.**  Equal sets count as one.  In each prefix shingle's bucket all members are
  first compared with the member that has the fewest rarer shingles.  Only what that leaves in different
  components is then compared pair by pair, so a group of n near copies costs about n comparisons and
  still no link between components is missed.  Of two linked sets the smaller one has their first common
  shingle in its first seventh, so texts of one template that stay below the threshold, which have their own
  words there, make no pairs.  Buckets of very common shingles are salted.

The result is the groups, not the links: most links within a group are never looked at, so neither they nor a
document's number of links are known.  NULL, empty and wordless texts have no shingles and are linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.tables import batch, ready, stored
from tarmac.llm.words import Splitter, row_shingles, text_blocks

SHINGLE_WORDS = 5
_RANK_BITS = 23        # the rank table has 2**23 one-byte entries at any corpus size
_LEAST_RANK = 3        # shingles in fewer than 2**3 texts count as rare
_HELD_SHINGLES = 3_000_000
_HASH_BITS = 57        # a token is a rank of 6 bits above 57 bits of the shingle's hash
_SALT_RANK = 14        # buckets expected to hold over 2**14 members are salted

_U = np.uint64
_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("n", pa.int32()),
                        ("prefix", pa.list_(pa.int64())), ("spread", pa.binary())])
_MEMBER = pa.schema([("token", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("n", pa.int32()), ("pos", pa.int32())])


def _frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots of shingles that repeat within a few million others, with how often."""
    splitter, held, size = Splitter(), [], 0

    def repeats() -> pa.RecordBatch:
        shingles = np.concatenate([np.zeros(0, _U), *held])
        held.clear()
        shingles.sort()
        again, more = np.unique(shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array((again >> _U(64 - _RANK_BITS)).astype(np.int64)), pa.array(more + 1)], names=["slot", "hits"])

    for b in batches:
        for _, data, offsets in text_blocks(b.column(0)):
            held.append(np.concatenate(list(row_shingles(splitter.split(data, offsets), SHINGLE_WORDS))))
            size += len(held[-1])
            if size >= _HELD_SHINGLES:
                yield repeats()
                size = 0
    yield repeats()


def _ranks(docs: DataFrame, text: str) -> np.ndarray:
    found = (docs.select(text).mapInArrow(_frequent, "slot long, hits long").groupBy(F.col("slot").cast("int").alias("slot"))
             .agg(F.log2(F.sum("hits")).cast("byte").alias("rank")).where(f"rank >= {_LEAST_RANK}").toArrow())
    ranks = np.zeros(1 << _RANK_BITS, np.uint8)
    ranks[found["slot"].to_numpy()] = found["rank"].to_numpy()
    return ranks


def prefix_length(n: int) -> int:
    return n - (3 * n + 3) // 4 + 1


def _signatures(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Digest, size and rare-first prefix of each set; a set repeated within a task has no second prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(_ranks(docs, text))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, ranks, seen = Splitter(), shared.value, set()
        for b in batches:
            for row, data, offsets in text_blocks(b.column(1)):
                sizes, digests, lengths, prefixes, known, spreads = [], [], [0], [], [], []
                for s in row_shingles(splitter.split(data, offsets), SHINGLE_WORDS):
                    digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                    sizes.append(len(s))
                    spreads.append(spread(s))
                    digests.append(digest)
                    known.append(digest in seen or not len(s))
                    if not known[-1]:
                        seen.add(digest)
                        tokens = ranks[s >> _U(64 - _RANK_BITS)].astype(_U) << _U(_HASH_BITS) | s >> _U(64 - _HASH_BITS)
                        tokens.sort()
                        prefixes.append(tokens[:prefix_length(len(s))])
                        lengths.append(lengths[-1] + len(prefixes[-1]))
                    else:
                        lengths.append(lengths[-1])
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                values = np.concatenate(prefixes).astype(np.int64) if prefixes else np.zeros(0, np.int64)
                listed = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(values), mask=pa.array(known))
                yield batch(_SIGNATURE, [b.column(0)[row: row + len(sizes)], halves[:, 0], halves[:, 1], sizes, listed, spreads])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, "doc_id long, h1 long, h2 long, n int, prefix array<long>, spread binary")


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by token and digest, those whose token occurs in two different sets, each once.

    One row is held back between batches, so memory doesn't grow with a token's rows.  Salted tokens
    (very common ones) all pass, as one task sees only part of their rows.
    """
    held, held_out = None, False
    for b in batches:
        rows = np.column_stack([c.to_numpy() for c in b.columns]).astype(np.int64)
        if held is not None:
            rows = np.vstack([held, rows])
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (rows[1:, :3] != rows[:-1, :3]).any(1)
        rows = rows[fresh]
        same = rows[1:, 0] == rows[:-1, 0]
        out = rows[:, 0] >> _HASH_BITS >= _SALT_RANK
        out[1:] |= same
        out[:-1] |= same
        held, was_out = rows[-1:], held_out
        held_out = bool(out[-1])
        if was_out:  # the first row went out with the batch before
            out[0] = False
            held_out |= len(rows) == 1
        rows = rows[out]
        if len(rows):
            yield batch(_MEMBER, list(rows.T))


def _can_link(n: str, pos: str, m: str, at: str):
    """Length and positional filters for sets of sizes n and m whose tokens at pos and at are equal."""
    return F.expr(f"4 * least({n}, {m}) >= 3 * greatest({n}, {m}) and 7L * least({n} - {pos}, {m} - {at}) >= 3L * ({n} + {m})")


def spread(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 256 equal ranges of hashes, 255 at most."""
    return np.minimum(np.bincount((shingles >> _U(56)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes()


def _close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix filter: pairs whose sets can still be similar by how they spread over hash ranges.

    The counts of a range differ by no more than the shingles that only one set has there, and of those
    sets with 75 % similarity have at most a seventh of both sizes.
    """
    for b in batches:
        one, two = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16) for c in (b.column(3), b.column(4)))
        keep = 7 * np.abs(one - two).sum(1, dtype=np.int64) <= b.column(2).to_numpy()
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1)], names=["u", "v"]).filter(pa.array(keep))


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least 75 %."""
    if not len(x) or not len(y):
        return False
    union = np.concatenate([x, y])
    union.sort()
    common = int((union[1:] == union[:-1]).sum())
    return 100 * common >= 75 * (len(x) + len(y) - common)


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splitter = Splitter()
    for b in batches:
        linked = []
        sets: dict[int, np.ndarray] = {}
        for ids, texts in ((b.column(0), b.column(2)), (b.column(1), b.column(3))):
            ids = ids.to_pylist()
            for row, data, offsets in text_blocks(texts):
                sets.update(zip(ids[row:], row_shingles(splitter.split(data, offsets), SHINGLE_WORDS), strict=False))
        for u, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
            linked.append(similar(sets[u], sets[v]))
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1)], names=["u", "v"]).filter(pa.array(linked))


def _both(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """Pairs (u, v) with the facts about u and about v, read only for the ids that occur."""
    ids = stored(pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct(), "jaccard-ids")
    facts = stored(facts.join(ids, "id", "left_semi"), "jaccard-facts")
    names = [c for c in facts.columns if c != "id"]
    return (pairs.join(facts.select(F.col("id").alias("u"), *(F.col(c).alias(f"{c}_u") for c in names)), "u")
            .join(facts.select(F.col("id").alias("v"), *(F.col(c).alias(f"{c}_v") for c in names)), "v"))


def _linked(pairs: DataFrame, signatures: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the distinct pairs (u, v) whose whole texts are similar enough."""
    known = _both(pairs, signatures.select(F.col("doc_id").alias("id"), "n", "spread"))
    close = stored(known.select("u", "v", F.expr("cast(n_u as long) + n_v"), "spread_u", "spread_v").mapInArrow(_close, "u long, v long"), "jaccard-close")
    return _both(close, docs).select("u", "v", "text_u", "text_v").mapInArrow(_verify, "u long, v long")


def _apart(placed: DataFrame) -> DataFrame:
    """Distinct pairs (u, v) of bucket members ``(token, d, n, pos, g)`` in different components g that can be linked.

    Members of a bucket's largest component never meet each other.
    """
    largest = (placed.groupBy("token", "g").agg(F.count("*").alias("size")).groupBy("token")
               .agg(F.max(F.struct("size", "g"))["g"].alias("main"), F.count("*").alias("groups")).where("groups > 1").drop("groups"))
    live = placed.join(largest, "token")
    # Sizes meet by their number of binary digits: a set of n shingles links with none above 4 n / 3.
    small = (live.where("7 * pos <= n")
             .withColumn("digits", F.explode(F.expr("sequence(length(bin(n)), length(bin(7L * (n - pos) div 3 - n)))")))
             .withColumn("in_main", F.explode(F.expr("if(g = main, array(false), array(false, true))"))).drop("main"))
    large = live.select("token", F.expr("length(bin(n))").alias("digits"), F.expr("g = main").alias("in_main"),
                        *[F.col(c).alias(f"{c}2") for c in ("d", "n", "pos", "g")])
    return (small.join(large, ["token", "digits", "in_main"])
            .where(F.expr("g <> g2 and (n < n2 or n = n2 and d < d2)") & _can_link("n", "pos", "n2", "pos2"))
            .select(F.least("d", "d2").alias("u"), F.greatest("d", "d2").alias("v")).distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row.

    ``component_id`` is the smallest id reachable by links, its own for a row without links.  Ids must be
    distinct and not NULL; other columns are ignored.  An empty table gives an empty result.
    """
    ready(docs.sparkSession)
    signatures = stored(_signatures(docs, doc_id, text), "jaccard-signatures")
    sets = stored(signatures.where("n > 0").groupBy("h1", "h2").agg(F.min("doc_id").alias("d")), "jaccard-sets")
    prefixes = signatures.where("prefix is not null").select("h1", "h2", "n", F.posexplode("prefix").alias("pos", "token"))
    salt = F.expr(f"if(token >> {_HASH_BITS} >= {_SALT_RANK}, pmod(h1, 1L << least(20, (token >> {_HASH_BITS}) - {_SALT_RANK - 1})), 0L)")
    shared = (prefixes.select("token", "h1", "h2", "n", "pos").repartition("token", salt)
              .sortWithinPartitions("token", "h1", "h2").mapInArrow(_shared, "token long, h1 long, h2 long, n int, pos int"))
    members = stored(shared.join(sets, ["h1", "h2"]).select("token", salt.alias("salt"), "d", "n", "pos"), "jaccard-members")

    # Compare every member with the one of its bucket that has the fewest rarer shingles.
    centre = F.min(F.struct("pos", "d", "n")).alias("c")
    centres = members.groupBy("token", "salt").agg(centre)
    tops = centres.select("token", "c.*").groupBy("token").agg(centre, F.count("*").alias("salts")).where("salts > 1")
    pair = [F.least("d", "c.d").alias("u"), F.greatest("d", "c.d").alias("v")]
    near = [F.expr("d <> c.d"), _can_link("n", "pos", "c.n", "c.pos")]
    stars = members.join(centres, ["token", "salt"]).where(near[0] & near[1]).select(pair)
    tied = centres.select("token", "c.*").join(tops, "token").where(near[0] & near[1]).select(pair)
    corpus = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    tested = stored(stars.union(tied).distinct(), "jaccard-pairs")
    links = stored(_linked(tested, signatures, corpus), "jaccard-links")
    groups = connected_components(links)

    placed = stored(members.join(groups.withColumnRenamed("id", "d"), "d", "left")
                    .select("token", "d", "n", "pos", F.coalesce("component", "d").alias("g")), "jaccard-placed")
    rest = stored(_apart(placed).join(tested, ["u", "v"], "left_anti"), "jaccard-pairs")
    groups = connected_components(links.union(_linked(rest, signatures, corpus)))

    return (signatures.select("doc_id", "h1", "h2", F.col("n").cast("long").alias("n_shingles"))
            .join(sets, ["h1", "h2"], "left").join(groups.withColumnRenamed("id", "d"), "d", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "d")).otherwise(F.col("doc_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id, unchanged.

    Of rows that repeat an id one stays.  Rows without shingles or without an id all stay.
    """
    report = stored(near_duplicates(docs, doc_id, text).where("doc_id is not null"), "near-duplicates")
    extra = stored(report.where("component_id <> doc_id").select(F.col("doc_id").alias(doc_id)).distinct(), "near-duplicate-ids")
    repeated = stored(report.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc_id").alias(doc_id)), "repeated-ids")
    kept = docs.join(extra, doc_id, "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, doc_id, "left_anti").unionByName(kept.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id]))
    return kept.select(*[f"`{c}`" for c in docs.columns])
