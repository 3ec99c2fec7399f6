"""Phrases, sequence packing and importance resampling against brute force, on normal and odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import jobs, packing, phrases, resampling

TYPES = "doc_id long, text string, lang string, n string, word string, length string, score string, first string"
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, rows):
    """(doc_id, text, lang) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, *"abcde") for r in rows], TYPES).repartition(3)


def made_up(count=120):
    """Texts made up for the tests: few words, so that phrases repeat, and odd ones between them."""
    rnd = random.Random(3)
    words = ["The", "cat", "sat", "on", "ÉTÉ", "été", "a b", "x1", "\x00", "mat"]
    texts = ["".join(rnd.choice(words) + rnd.choice("     \t\t.\n,") for _ in range(rnd.randrange(90))) for _ in range(count)]
    odd = [None, "", " \t ", ".", "the cat sat on", "word " * 3000, "<|endoftext|> the end", "\U0001f600 cat sat"]
    rows = [(k, t, rnd.choice(["en", "fr", None])) for k, t in enumerate([*texts, *odd, *odd])]
    return rows + [(rows[4][0], "the cat sat on a mat again", "en"), rows[5]]


def brute_force_phrases(rows, least, longest_list):
    total, f = Counter(), defaultdict(Counter)
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if counts[p[i:i + k]] <= a}
        found = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, total[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(found)[:longest_list], 1)]
    return sorted(out)


@pytest.mark.parametrize("group_leaves", [phrases.GROUP_LEAVES, 3])
def test_phrases_equal_brute_force(spark, monkeypatch, group_leaves):
    # With groups of three leaves nearly every prefix is extended.
    monkeypatch.setattr(phrases.phrase_counts, "__defaults__", (100, group_leaves))
    rows = made_up()
    got = sorted(map(tuple, phrases.collocations(documents(spark, rows), least=6, longest_list=40).collect()))
    assert got == brute_force_phrases(rows, 6, 40) and {r[0] for r in got} == {"en", "fr", "und"}


def test_phrases_are_reported_once_by_each_running_task(spark):
    """Counts of one phrase must not multiply with the number of parts that the texts lie in."""
    texts = spark.range(40).selectExpr("'en' as lang", "'the cat sat' as text").repartition(40)
    everything = [np.full(phrases.FILTER_BITS // 8, 255, np.uint8)] * 3
    counts = phrases._suffixes(texts, everything).groupBy("w1").agg({"n": "sum", "*": "count"}).collect()
    assert [r["sum(n)"] for r in counts] == [40, 40]
    assert all(r["count(1)"] <= spark.sparkContext.defaultParallelism for r in counts)


def test_phrase_scores_beyond_64_bits(spark):
    top, bottom = (10 ** 12,) * 2, (10 ** 9, 10 ** 12)
    row = spark.range(1).selectExpr(*[f"{v}L as {c}" for c, v in zip("anlr", (*top, *bottom), strict=True)])
    exact = row.select(phrases._whole(*map(row.__getitem__, "an")).alias("t"), phrases._whole(*map(row.__getitem__, "lr")).alias("b"))
    assert exact.selectExpr("t * 1000 div b").first()[0] == 10 ** 6


def weigh(texts):
    """Numbers of words and buckets of features of each text."""
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        yield len(words), [zlib.crc32(x.encode()) % 10000 for x in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))]]


def test_resampling_equals_brute_force(spark):
    rows, target = made_up(), ["the cat sat", None, "on ÉTÉ"]
    held, wanted = [*weigh(t for _, t, _ in rows)], [*weigh(target)]
    s, t = (Counter(b for _, found in part for b in found) for part in (held, wanted))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    want = []
    for (k, _, _), (n, found) in zip(rows, held, strict=True):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        want.append([k, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    order = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, r in enumerate(order[:len(order) // 4], 1):
        r[5] = rank
    got = resampling.resample(documents(spark, rows), documents(spark, [(0, x, None) for x in target])).collect()
    key = lambda r: [(x is None, x or 0) for x in r]
    assert sorted(map(list, got), key=key) == sorted(want, key=key)


def check_places(rows, size, got, file=FILE):
    """Every document's tokens are there once and in order, and no sequence has gaps or is too long; returns the number of sequences."""
    tokenizer, pieces, sequences = Tokenizer.from_file(file), defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        mine = sorted(pieces.pop(k), key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(ids) // size))) and all(r.length == size for r in mine[1:])
        assert [r.start for r in mine] == [sum(x.length for x in mine[:j]) for j in range(len(mine))]
        assert b"".join(bytes(r.tokens) for r in mine) == np.array(ids, "<u4").tobytes()
    assert not pieces
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= size
    return len(sequences)


def test_packing_keeps_every_token(spark):
    rows = [(k, *r[1:]) for k, r in enumerate(made_up())]
    got = packing.pack(packing.token_pieces(documents(spark, rows), FILE, 64, 2), 64).collect()
    used = check_places(rows, 64, got)
    assert used <= 1.03 * sum(r.length for r in got) / 64 + 1


@pytest.mark.parametrize("shape", [lambda r: r.randrange(1, 1024), lambda r: r.choice([3, 50, 51, 700]), lambda r: min(1023, int(r.expovariate(0.01)) + 1), lambda r: 600])
def test_plans_use_up_the_histogram(shape):
    rnd = random.Random(1)
    histogram = np.bincount([shape(rnd) for _ in range(20_000)], minlength=1025)
    plan, used = packing.plan(histogram, 1024), np.zeros(1025, int)
    for content, count in plan.items():
        assert sum(length * copies for length, copies in content) <= 1024
        for length, copies in content:
            used[length] += copies * count
    assert (used == histogram).all()
    least = max(-(-int(histogram @ np.arange(1025)) // 1024), int(histogram[513:].sum()))
    assert plan.total() <= 1.01 * least + 1


def test_empty_tables(spark):
    none = documents(spark, [(0, None, None)]).where("false")
    assert phrases.collocations(none).count() == 0
    assert resampling.resample(none, none).count() == 0
    assert packing.pack(packing.token_pieces(none, FILE, 64, 2), 64).count() == 0


def test_jobs_over_a_folder(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = {r.doc_id: r for r in jobs.table(spark, folder, "documents").collect()}
    assert sorted(map(tuple, jobs.document_phrases(spark, folder).collect())) == brute_force_phrases([(k, r.text, r.lang) for k, r in docs.items()], 100, 2000)
    drawn = jobs.document_resampling(spark, folder)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and {r.doc_id for r in drawn.collect()} == set(docs)
    packed = jobs.document_packing(spark, folder)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    tokenizer = Tokenizer.from_file(FILE)
    for r in packed.collect():
        ids = [*tokenizer.encode(docs[r.doc_id].text or "", add_special_tokens=False).ids, 2][r.start: r.start + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
