"""Personal data and the terms that give it away.

Four kinds of identifiers are found by their form: e-mail and IP addresses, payment cards and phone
numbers.  Masking them isn't enough where other words still point to them, such as a name that stands
beside the same address again and again.  So the corpus is asked how much a term reveals: from how often
terms and identifiers occur together, the share of an identifier's information (its surprise, in bits) that
seeing the term already gives.  Terms above one threshold are generalised to a placeholder, terms above a
higher one are removed.

Copies of one passage are no evidence, nor do they hide any: documents that use a term in the same context
count once, both beside the identifier and in the whole corpus.  Any word can be such a term, account names and
customer numbers with digits too, unless the digits are part of an identifier.  NULL and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import ready, stored, strings
from tarmac.llm.words import NOT_ALPHANUMERIC, Splitter, Words, mix, text_blocks

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
GENERALISE, REMOVE = 0.8, 0.95   # shares of an identifier's information
MIN_CONTEXTS = 4
CONTEXT_WORDS = 5
BLOCK_TERMS = 1_000_000          # terms that one pass over the texts looks for
BUFFER_USES = 1_000_000          # uses of terms that a task gathers before it passes them on

Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NO_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# Matches begin at the start of a run of digits; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """One look at each @: back over the local part, on over the domain."""
    end, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > end and not _NO_LOCAL.match(text, begin - 1):
            begin -= 1
        if begin < at and (found := _DOMAIN.match(text, at)):
            end = found.end()
            yield begin, end
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))


def identifiers(text: str) -> list[list[Span]]:
    """Leftmost non-overlapping spans of each of ``KINDS``, in code points; matches that fail their check are left out."""
    emails = list(_emails(text)) if "@" in text else []
    if not _DIGIT.search(text):
        return [emails, [], [], []]
    ips = [m.span() for m in _IP.finditer(text) if all(len(d := p.lstrip("0")) < 4 and int(d or 0) <= 255 for p in m[0].split("."))]
    cards = [m.span() for m in _CARD.finditer(text) if len(m[0]) > 12 and 13 <= len(d := _NO_DIGIT.sub("", m[0])) <= 19 and luhn(d)]
    phones = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15] if "+" in text else []
    return [emails, ips, cards, phones]


def _uses(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, number of the term, use) of each row and sorted term in it.

    The use is a hash of the words around the term, the smallest one where a row has the term several times;
    so a row counts once for a term, and rows that copy each other have the same use.
    """
    hashes = words.hash.astype(np.int64)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == hashes)
    if not len(hit):
        return hit, hit, hit
    row = np.searchsorted(words.first, hit, "right") - 1
    begin, end, use = words.first[row], words.first[row + 1], np.zeros(len(hit), np.uint64)
    for k in range(-CONTEXT_WORDS, CONTEXT_WORDS + 1):
        near = hit + k
        inside = (near >= begin) & (near < end)
        use = use * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, words.hash[np.where(inside, near, 0)], np.uint64(0))
    key = row * len(terms) + at[hit]
    order = np.argsort(key, kind="stable")
    key, first = np.unique(key[order], return_index=True)
    return key // len(terms), key % len(terms), np.minimum.reduceat(mix(use)[order], first).astype(np.int64)


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each identifier and word beside it, with the document's use of the word."""
    splitter, reach = Splitter(NOT_ALPHANUMERIC), 40 * CONTEXT_WORDS
    for b in batches:
        rows, names, contexts, terms = [], [], [], []
        for row, text in enumerate(strings(b.column(1))):
            spans = [s for same in identifiers(text) for s in same]
            taken = bytearray(len(text) if spans else 0)
            for start, end in spans:
                taken[start:end] = b"\1" * (end - start)
            for start, end in spans:
                before = list(_WORD.finditer(text, max(0, start - reach), start))[start > reach:][-CONTEXT_WORDS:]
                after = list(_WORD.finditer(text, end, end + reach))[: -1 if end + reach < len(text) else None][:CONTEXT_WORDS]
                around = [m[0].translate(_LOWER) for m in before + after]
                near = {w for w, m in zip(around, before + after, strict=True) if not _DIGIT.search(w) or 1 not in taken[m.start(): m.end()]}
                rows += [row] * len(near)
                names += [text[start:end]] * len(near)
                contexts += [" ".join(around)] * len(near)
                terms += near
        if not terms:
            continue
        hashes = np.concatenate([splitter.split(data, offsets).hash for _, data, offsets in text_blocks(pa.array(terms, pa.string()))]).astype(np.int64)
        wanted, number = np.unique(hashes, return_inverse=True)
        keys, uses = [], []
        for first, data, offsets in text_blocks(b.column(1)):
            row, at, use = _uses(splitter.split(data, offsets), wanted)
            keys.append((first + row) * len(wanted) + at)
            uses.append(use)
        keys, uses = np.concatenate([*keys, [np.iinfo(np.int64).max]]), np.concatenate([*uses, [0]])
        own = np.array(rows) * len(wanted) + number
        at = np.searchsorted(keys, own)
        whole = keys[at] == own   # a piece of a word that an identifier cuts is no term
        columns = [b.column(0).take(pa.array(rows)), pa.array(names, pa.string()), pa.array(contexts, pa.string()), pa.array(hashes), pa.array(uses[at])]
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(whole)) for c in columns], names=["doc_id", "identifier", "context", "term", "use"])


def _blocks(terms: DataFrame, columns: list[str]) -> Iterator[list[np.ndarray]]:
    """The term table in sorted blocks of bounded size."""
    count = terms.count()
    parts = -(-count // BLOCK_TERMS)
    for k in range(parts):
        block = terms.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == k).select(*columns).toArrow()
        rows = [block[c].to_numpy() for c in columns]
        order = np.argsort(rows[0])
        yield [r[order] for r in rows]


def disclosing_terms(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = GENERALISE,
                     min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """``(term, disclosure)``: hashed words and the largest share of an identifier's information they reveal."""
    ready(docs.sparkSession)
    corpus = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    near = stored(corpus.mapInArrow(_contexts, "doc_id long, identifier string, context string, term long, use long"), "pii-contexts")

    def different(column: str, *by: str) -> DataFrame:
        return near.select(*by, column).distinct().groupBy(*by).agg(F.count("*").alias(f"{column}s"))

    total = float(corpus.count())
    known = (different("doc_id", "identifier").join(different("context", "identifier"), "identifier")
             .select("identifier", F.expr(f"ln({total} / least(doc_ids, contexts))").alias("information")).where("information > 0"))
    pairs = stored(different("context", "identifier", "term").where(f"contexts >= {min_contexts}")
                   .join(different("use", "identifier", "term"), ["identifier", "term"]).join(known, "identifier"), "pii-pairs")
    # With more uses than this a term reveals less than the threshold of every identifier.
    most = pairs.groupBy("term").agg(F.max(F.expr(f"uses * exp({1 - threshold} * information) * 1.001 + 1")).alias("most"))
    seen = None
    for wanted, limits in _blocks(most, ["term", "most"]):
        def count(batches: Iterable[pa.RecordBatch], wanted: np.ndarray = wanted, limits: np.ndarray = limits) -> Iterator[pa.RecordBatch]:
            """Different uses of each term, or one NULL for all uses of a term that has passed its limit."""
            splitter, common, found, size = Splitter(NOT_ALPHANUMERIC), np.zeros(len(wanted), bool), [], 0

            def different_uses() -> pa.RecordBatch:
                at, use = (np.concatenate(c) for c in zip(*found, strict=True))
                use, first = np.unique(use, return_index=True)
                at = at[first]
                over = np.flatnonzero(np.bincount(at, minlength=len(wanted)) > limits)
                common[over] = True
                rare = ~common[at]
                return pa.RecordBatch.from_arrays([pa.array(np.concatenate([wanted[at[rare]], wanted[over]])),
                                                   pa.concat_arrays([pa.array(use[rare]), pa.nulls(len(over), pa.int64())])], names=["term", "use"])

            for b in batches:
                for _, data, offsets in text_blocks(b.column(0)):
                    _, at, use = _uses(splitter.split(data, offsets), wanted)
                    found.append((at[~common[at]], use[~common[at]]))
                    size += len(found[-1][0])
                    if size > BUFFER_USES:
                        yield different_uses()
                        found, size = [], 0
            if found:
                yield different_uses()

        part = corpus.select("text").mapInArrow(count, "term long, use long").distinct()
        part = part.groupBy("term").agg(F.count("*").alias("n"), F.expr("bool_or(use is null)").alias("common")).where("not common")
        seen = part if seen is None else seen.union(part)
    if seen is None:
        return pairs.select("term", F.lit(1.0).alias("disclosure")).limit(0)
    share = F.expr("1 + ln(least(1D, uses / n)) / information")
    return stored(pairs.join(seen, "term").groupBy("term").agg(F.max(share).alias("disclosure")).where(F.col("disclosure") >= threshold), "pii-terms")


def _term_spans(texts: pa.Array, terms: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """By row, (start, end, number of the term) of each listed word, in code points."""
    splitter, found = Splitter(NOT_ALPHANUMERIC), {}
    for row, data, offsets in text_blocks(texts):
        words = splitter.split(data, offsets)
        at = np.minimum(np.searchsorted(terms, words.hash.astype(np.int64)), len(terms) - 1)
        for w in np.flatnonzero(terms[at] == words.hash.astype(np.int64)).tolist():
            k = int(np.searchsorted(words.first, w, "right")) - 1
            chars = [int((data[offsets[k]: p] & 0xC0 != 0x80).sum()) for p in (words.start[w], words.end[w])]
            found.setdefault(row + k, []).append((*chars, int(at[w])))
    return found


def personal_data(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, email, ip, card, phone, term)``: the spans of each kind in every text, as ``[start, end]`` in code points."""
    ready(docs.sparkSession)
    span = "array<array<int>>"
    columns = ", ".join(f"{k} {span}" for k in (*KINDS, TERM))
    blocks = [terms for (terms,) in _blocks(terms, ["term"])] or [np.zeros(0, np.int64)]
    kind = pa.list_(pa.list_(pa.int32()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = [identifiers(t) for t in strings(b.column(1))]
            near = [[] for _ in spans]
            for block in blocks:
                for row, found in (_term_spans(b.column(1), block) if len(block) else {}).items():
                    taken = [s for same in spans[row] for s in same]
                    near[row] += [[f, t] for f, t, _ in found if not any(f < e and s < t for s, e in taken)]
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array([s[k] for s in spans], kind) for k in range(4)), pa.array([sorted(n) for n in near], kind)],
                                             names=["doc_id", *KINDS, TERM])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(run, f"doc_id long, {columns}")


def sanitised(docs: DataFrame, terms: DataFrame, text: str = "text", remove: float = REMOVE) -> DataFrame:
    """``docs`` with identifiers replaced by their kind, such as ``[EMAIL]``, and disclosing terms by ``[TERM]`` or nothing."""
    ready(docs.sparkSession)
    place = docs.columns.index(text)
    blocks = list(_blocks(terms, ["term", "disclosure"]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            old = b.column(place).to_pylist()
            marks = [[(s, e, f"[{k.upper()}]") for k, spans in zip(KINDS, identifiers(t or ""), strict=True) for s, e in spans] for t in old]
            for names, disclosure in blocks:
                for row, found in _term_spans(b.column(place), names).items():
                    marks[row] += [(s, e, "" if disclosure[k] >= remove else "[TERM]") for s, e, k in found]
            new = []
            for t, spans in zip(old, marks, strict=True):
                parts, at = [], 0
                for s, e, name in sorted(spans):
                    if s >= at:
                        parts += [t[at:s], name]
                    at = max(at, e)
                new.append("".join([*parts, t[at:]]) if spans else t)
            yield b.set_column(place, b.schema.field(place), pa.array(new, b.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
