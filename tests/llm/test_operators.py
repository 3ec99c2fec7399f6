"""Each text operator against a brute-force version, an exact round trip or held-out labels, with odd rows.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import bpe, decontaminate, jaccard, language, pii, quality, toxicity, urls, warc, wrappers
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randrange(40)) for _ in range(n)]


def docs(spark, texts):
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def odd_texts():
    long = " ".join(words(30_000, 1))
    return [None, "", " \n\t ", "word", "word", "é漢字 🎉 ñ", long, long, "a b c d", "same five words right here", "same five words right here"]


def brute_components(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                one, two = group[a], group[b]
                group = [min(one, two) if g in (one, two) else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_near_duplicates_equal_brute_force(spark):
    texts = odd_texts()
    for seed in range(6):  # groups of copies with more and more changed words, and a passage that all share
        base = words(80, seed)
        for k in range(12):
            copy = list(base)
            for at in random.Random(k).sample(range(80), k // 2):
                copy[at] = f"new{k}"
            texts.append(" ".join(copy + words(12, 99)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs(spark, texts)).collect()}
    assert got == dict(enumerate(brute_components(texts)))
    kept = jaccard.without_near_duplicates(docs(spark, texts).union(docs(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect() if r.text and r.text.strip()) == sorted({g for k, (n, g) in got.items() if g == n or n} - {0, 1, 2})


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard.near_duplicates(docs(spark, ["x"]).where("false")).count() == 0


def test_identifiers_match_the_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return (True, all(int(p) <= 255 for p in found.split(".")) if kind == 1 else None,
                13 <= len(digits) <= 19 and pii.luhn(digits), 9 <= len(digits) <= 15)[kind]

    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "b.", "@", "-", " ", "+1 ", "12", "4", "25.", "3.3.", "(5)", "é", "\n", "x@y.z", "4111111111111111"])
                       for _ in range(rng.randrange(25)))
        expected = [[m.span() for m in re.finditer(p, text) if valid(k, m[0])] for k, p in enumerate(patterns)]
        assert pii.identifiers(text) == expected, text
    assert pii.identifiers("1" * 300_000 + "a" * 300_000 + "@") == [[], [], [], []]


def test_address_parts_of_any_length():
    zeros = "0" * 5000
    assert pii.identifiers(f"1.2.3.{zeros} 1.2.3.{zeros}7 1.2.3.{zeros}256")[1] == [(0, 5006), (5007, 10014)]


def test_terms_beside_one_address_are_masked(spark):
    texts = [f"{a} {b} zorblax one@two.example {c} {d}" for a, b, c, d in zip(*[iter(words(40, 5))] * 4, strict=True)]
    texts += [" ".join(words(50, k)) for k in range(40)] + ["copied quux near@by.example text"] * 9 + [None, ""]
    table = docs(spark, texts)
    terms = pii.disclosing_terms(table)
    out = {r.doc_id: r.text for r in pii.sanitised(table, terms).collect()}
    assert "zorblax" not in out[0] and "[EMAIL]" in out[0]
    assert out[15] == texts[15] and out[50] == "copied quux [EMAIL] text" and out[len(texts) - 2] is None
    spans = {r.doc_id: r for r in pii.personal_data(table, terms).collect()}
    (start, end), = spans[0].term
    assert texts[0][start:end] == "zorblax" and spans[len(texts) - 1].email == []


def test_copies_neither_hide_nor_make_disclosing_terms(spark):
    texts = [" ".join([*words(6, k), "Zorblax", "kx4711", "one@two.example 4111 1111 1111 1111", *words(6, 100 + k)]) for k in range(10)]
    texts += [texts[0]] * 200
    # An everyday word that stands beside an address in four contexts, one of them copied, and elsewhere in many.
    texts += [" ".join([*words(6, 200 + k), "market by@other.example", *words(6, 300 + k)]) for k in range(4)]
    texts += [texts[-1]] * 200 + [" ".join([*words(9, 400 + k), "market", *words(9, 500 + k)]) for k in range(60)]
    table = docs(spark, texts)
    found = pii.personal_data(table, pii.disclosing_terms(table)).collect()
    assert {r.doc_id: [texts[r.doc_id][a:b] for a, b in r.term] for r in found} == {k: ["Zorblax", "kx4711"] if k < 210 else [] for k in range(len(texts))}
    assert pii.disclosing_terms(docs(spark, ["éa@b.example"])).count() == 0


def test_maximal_segments_equal_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-0.5, -0.5, 1.5, 2.0]) for _ in range(rng.randrange(1, 14))]

        def best(lo, hi, scores=scores):  # the best segment, then what is left and right of it
            found = [(sum(scores[a:b]), a - b, -a) for a in range(lo, hi) for b in range(a + 1, hi + 1)]
            if not found or max(found)[0] <= 0:
                return []
            total = max(found)[0]
            a, b = min(((-a, -a - n) for s, n, a in found if s == total), key=lambda p: (p[1] - p[0], p[0]))
            return [*best(lo, a), total, *best(b, hi)]

        at = [k for k, s in enumerate(scores) if s > 0]
        assert sorted(s for _, _, s in toxicity.segments(at, [scores[k] for k in at])) == pytest.approx(sorted(best(0, len(scores))))


def test_scores_rise_with_the_evidence():
    gains = [0.01, 3.0, 5.0, 6.9, 6.91, 7.2, 9.0, 20.0]
    scores = [toxicity.score_text([500], [g], 1000, 1.0, 0.1) for g in gains]
    assert scores == sorted(set(scores)) and 0 < scores[0] and scores[-1] <= 1
    assert toxicity.score_text([], [], 1, 1.0) == 0.0
    assert [s >= 0.5 for s in scores] == [g - float(np.log(1000)) > -np.log(np.log(2)) for g in gains]


def test_toxicity_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    table, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    lexicon = toxicity.learn(table, labels.where(~language.held_out()))
    found = toxicity.toxicity(table, lexicon).join(labels.where(language.held_out()), "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in found}
    assert n[1, 1] > 0.75 * (n[1, 1] + n[1, 0]) and n.get((0, 1), 0) < 0.01 * n[0, 0]
    assert all(r.score == 0 for r in toxicity.toxicity(docs(spark, odd_texts()), lexicon).collect())


def test_language_on_held_out_rows(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    learned = language.profiles(table.where(~language.held_out()))
    found = language.identify(table, learned).join(table.where(language.held_out()), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs(spark, [None, "", "12 !?", "the"]), learned).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[3] in learned


def test_quality_counts_equal_brute_force(spark):
    texts = [*odd_texts(), "a b c d e f a b c d e g", "x\nx\n \n \ny x\nx", "## **| <a> 100%", "Ab ab AB aB ab Ab ab AB aB ab"]
    for r in quality.quality(docs(spark, texts), np.zeros(1 << quality.SLOT_BITS)).collect():
        t = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        counts = {x: 0 for x in runs}
        for x in runs:
            counts[x] += 1
        again = {i + k for i, x in enumerate(runs) if counts[x] > 1 for k in range(5)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w)) and not (r.kept and r.base_failed)


def test_leaks_equal_brute_force(spark):
    rng = random.Random(6)
    vocabulary = ["ka", "lo", "mi", "é1", "X"]
    items = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (12, 12, 15, 10, 7, 7, 30)] + ["", None]
    texts = [None, "", *(" ".join(rng.choice(vocabulary) for _ in range(40)) for _ in range(20)), *(f"aa bb. {i} cc" for i in items)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    for size in (decontaminate.BLOCK_WORDS, 20):  # one automaton, then several
        blocks = decontaminate.automata(table, block_words=size)
        for r in decontaminate.contamination(docs(spark, texts), blocks).collect():
            w, hit, found = split(texts[r.doc_id]), set(), set()
            for k, item in enumerate(map(split, items)):
                n = min(10, len(item))
                for window in {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else ():
                    for i in range(len(w) - n + 1):
                        if tuple(w[i:i + n]) == window:
                            hit |= set(range(i, i + n))
                            found.add(str(k))
            assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))
        leak = items[2]
        cut = decontaminate.without_leaks(docs(spark, [f"{' '.join(words(20, 1))} {leak} end.", f"x {leak}", "clean", None]), blocks)
        assert {r.doc_id: r.text for r in cut.collect()} == {0: f"{' '.join(words(20, 1))}  end.", 2: "clean", 3: None}
    assert blocks.count() > 1
    nothing = decontaminate.contamination(docs(spark, texts), decontaminate.automata(table.where("text = ''")))
    assert {r.n_hit for r in nothing.collect()} == {0} and nothing.count() == len(texts)


def test_bpe_equals_the_library_and_returns_the_text(spark):
    rng, signs = random.Random(7), "abcdehtnorsi  \n\t'stmdlve.,!?01é ñßあ漢²½\x1c\x85\xa0　🎉_-AB"
    texts = [*odd_texts(), "it's <|endoftext|> here", "=" * 5000 + "x", *("".join(rng.choice(signs) for _ in range(rng.randrange(80))) for _ in range(400)),
             *("".join(rng.choice("aeinotrsh") for _ in range(4000)) for _ in range(4))]
    library = Tokenizer.from_file(TOKENIZER)
    apart = bpe.decoded(bpe.encoded(docs(spark, texts), TOKENIZER), TOKENIZER)
    at_once = bpe.round_trip(docs(spark, texts).withColumn("tokens", F.lit("clash")), TOKENIZER)
    assert at_once.schema == apart.schema
    for r in apart.collect() + at_once.collect():
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == (texts[r.doc_id] or "") and r.source == "s"


def test_url_rules_equal_brute_force(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", None, "block"), ("org", "/f", "allow")]
    hosts = ["net", "example.net", "a.example.net", "b.a.EXAMPLE.net", "xnet", "example.netx", "org", "q.org", "", "net.org", "com"]
    found = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/x?/y", "/f#a", "/en")] + [None, "", "no scheme", "x\ny://net/\n"]
    pages = spark.createDataFrame(list(enumerate(found)) * 2, "page_id long, url string").withColumn("host", F.lit("clash")).repartition(4)
    out = urls.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(out) == 2 * len(found)
    for r in out:
        rest = (found[r.page_id] or "").partition("://")[2]
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest).groups()
        fit = [(len(h + (p or "")), h + (p or ""), v) for h, p, v in rules
               if (host.lower() == h or host.lower().endswith("." + h)) and path.startswith(p or "")]
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, *(max(fit)[1:] if fit else (None, "allow")))


def test_wrappers_leave_the_article(spark):
    def page(k):
        body = "".join(f"<p>Part {k}{j} <b>bold</b>ly &amp; done<br>here</p>" for j in range(k % 4 + 1))
        return (f"<html><head><title>t{k}</title><script>if(a<b)'</p>'</script></head><body><nav><ul>{'<li><a>m</a></li>' * (k % 3 + 2)}</ul></nav>"
                f"<div class='cookie-notice'>ok {k}</div><main><h1>Head {k}</h1>{body}<p>Read more of our pages</p></main>"
                f"<div id=comments><p>first! {k}</p></div><form>f<input></form><footer>c</footer></body></html>")

    rows = [(k, f"http://h.example/{k}", page(k)) for k in range(24)] + [(90, None, None), (91, "x", ""), (92, "http://one.example", "<p>only <i>text</i>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    out = {r.page_id: r.text for r in wrappers.extract(pages, wrappers.infer_wrappers(pages)).collect()}
    for k in range(24):
        assert out[k] == " ".join([f"Head {k}", *(f"Part {k}{j} boldly & done here" for j in range(k % 4 + 1)), "Read more of our pages"])
    assert (out[90], out[91], out[92]) == ("", "", "only text")


def main_texts(spark, pages):
    """Main text of each (url, html)."""
    table = spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, html string").repartition(3)
    return [r.text for r in wrappers.extract(table, wrappers.infer_wrappers(table)).orderBy("page_id").collect()]


def test_the_wrapper_finds_text_outside_teasers(spark):
    def page(k):
        story = "".join(f"<p>Story {k} goes on in part {j}.</p>" for j in range(k % 3 + 3))
        return f"<div>Our daily paper, made with care for its readers</div><article><p>Teaser {k}</p></article><div><h1>Title {k}</h1>{story}</div><div>All rights reserved</div>"

    texts = main_texts(spark, [(f"http://paper.example/{k}", page(k)) for k in range(12)])
    assert texts == [" ".join([f"Teaser {k}", f"Title {k}", *(f"Story {k} goes on in part {j}." for j in range(k % 3 + 3))]) for k in range(12)]
    # A page alone shows no slots, so its article element decides.
    assert main_texts(spark, [("http://alone.example/", page(1))]) == ["Teaser 1"]


def test_wrappers_stay_small():
    rng = random.Random(5)
    kinds = ["<p>{}</p>", "<div>{}</div>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<section>{}</section>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>"]
    pages = ["<h1>Site</h1>" + "".join(rng.choice(kinds).format(f"{k} {j}") for j in range(rng.randrange(5, 60))) for k in range(300)]
    wrapper = wrappers.wrapper_of(pages[0])
    for page in pages[1:]:
        wrapper = wrappers.align(wrapper, wrappers.wrapper_of(page))
    single = {p.key for page in pages for p in wrappers.wrapper_of(page)}
    assert len(wrapper) <= (len(wrappers.skeleton(wrapper)) + 1) * (len(single) + 1) and len(wrappers.skeleton(wrapper)) < 20
    for page in pages[::50]:
        kept = wrappers.main_text(page, wrapper)
        assert kept == wrappers.main_text(page, wrappers.skeleton(wrapper)) == " ".join(t for _, t in wrappers.blocks(page)[1:])


def test_plain_pages_beside_pages_with_an_article(spark):
    pages = [(url, html) for url in ("http://mixed.example/", None) for html in (
        "<nav>menu</nav><article><p>In an article</p></article><div>beside it</div>", "<nav>menu</nav><div><p>In plain</p><p>elements</p></div>")]
    assert main_texts(spark, pages) == ["In an article", "In plain elements"] * 2


@pytest.mark.parametrize("count", [1, 2, 9, 10])
def test_copies_of_an_article_stay_whole(count):
    def texts(pages):
        wrapper = wrappers.wrapper_of(pages[0])
        for page in pages[1:]:
            wrapper = wrappers.align(wrapper, wrappers.wrapper_of(page))
        return [wrappers.main_text(page, wrapper) for page in pages]

    for element in ("article", "div"):
        copies = [f"<{element}><h1>Head</h1><h2>Day {k}</h2><p>The same long text</p></{element}>" for k in range(count)]
        assert texts(copies) == [f"Head Day {k} The same long text" for k in range(count)]
    plain = [f"<section>All our pages</section><div><p>A text of its own, number {k}</p></div>" for k in range(count)]
    assert texts(plain) == ["All our pages " * (count == 1) + f"A text of its own, number {k}" for k in range(count)]


@pytest.mark.parametrize(("page", "text"), [
    ("<div class='content has-sidebar'><article><p>Text</p></article><div class=sidebar>side</div></div>", "Text"),
    ("<div class='content has-sidebar'><p>Text</p><div class=sidebar>side</div></div>", "Text"),
    ("<div class='sidebar-left'><nav>menu</nav><main class='nav-page'><p>Text</p></main></div>", "Text"),
    ("<article class='post comments-open'><p>Text</p><div class=comments><p>first!</p></div></article>", "Text"),
    ("<header>Site</header><article><header class='entry-header'><h1>Head</h1></header><p>Text</p></article>", "Head Text"),
    ("<header class=has-logo>Site</header><div><header class='entry-header'><h1>Head</h1></header><p>Text</p></div>", "Head Text"),
    ("<main><div class='page-header'><h1>Head</h1></div><p>Text</p></main><div id=comments><article>first!</article></div>", "Head Text"),
])
def test_layout_classes_are_no_template(page, text):
    assert wrappers.main_text(page, wrappers.wrapper_of(page)) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<h2 id=search>Search</h2><p>a</p>", "Search a"),
    ("<h2 id='related-work'>Related work</h2><section id='related-work'><p>b</p></section>", "Related work b"),
    ("<p>At <span class='share-price'>42</span> now <span class=ad>Buy!</span></p>", "At 42 now"),
    ("<p>let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> be</p><div id=comments>first!</div><div class=ad>Buy!</div>", "let x=1 be"),
])
def test_names_made_from_an_articles_words_are_no_template(page, text):
    page = f"<article>{page}</article>"
    assert wrappers.main_text(page, wrappers.wrapper_of(page)) == text


def test_archive_round_trip(spark, workdir):
    big = "WARC/1.1\r\n\r\n\r\n" * 3 + "é" * 1_400_000 + "\r\n\r\nWARC/1.1\r\n"
    bodies = [None, "", "short", "short", "same " * 300, "same " * 300, "same " * 300, big, "\r\n\r\n"]
    rows = [(k, None if k == 3 else f"http://h/{k}\r\nX: y", b) for k, b in enumerate(bodies)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{workdir}/warc", "2026-06-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archive(spark, f"{workdir}/warc").collect()}
    for k, body in enumerate(bodies):
        data = (body or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[k].record_type, found[k].refers_to) == (("revisit", 6) if k in (4, 5) else ("response", None))


def test_archive_keeps_rows_without_an_id_and_repeated_ones(spark, workdir):
    same = "same " * 300
    rows = [(None, "u", "a"), (None, "u", same), (1, "u", "b"), (1, "v", "c"), (1, "u", same), (1, "u", same), (2, "u", same), (2, "u", same)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{workdir}/warc", "2026-06-01T00:00:00Z")
    found = [(r.page_id, r.url, r.payload_digest, r.refers_to) for r in warc.read_archive(spark, f"{workdir}/warc").collect()]
    expected = [(k, u, hashlib.sha1(b.encode()).hexdigest(), 2 if k == 1 and b == same else None) for k, u, b in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_archive_chunks_carry_running_digests(spark, workdir):
    rng = random.Random(3)
    payload = "".join(rng.choice("abc \u00e9\n") for _ in range(3 * warc.CHUNK_BYTES)) + "WARC/1.1\r\n tail"
    pages = spark.createDataFrame([(1, "u", payload), (2, "u", payload), (3, "u", None)], "page_id long, url string, html string")
    found, data = {}, payload.encode()
    for r in warc.chunk_table(pages).orderBy("record", "number").collect():
        so_far = found.get(r.page_id, b"") + r.bytes
        assert len(r.bytes) <= warc.CHUNK_BYTES and (r.length, r.digest) == (len(so_far), hashlib.sha1(so_far).hexdigest())
        found[r.page_id] = so_far
    assert found == {1: data, 2: data, 3: b""}

    warc.write_archive(pages, f"{workdir}/warc", "2026-06-01T00:00:00Z")
    read = {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in warc.read_archive(spark, f"{workdir}/warc").collect()}
    whole = (len(data), hashlib.sha1(data).hexdigest())
    assert read == {1: (*whole, 2), 2: (*whole, None), 3: (0, hashlib.sha1(b"").hexdigest(), None)}
    # Without one of its segments a record is refused.
    text = spark.read.option("lineSep", "WARC/1.1\r\n").text(f"{workdir}/warc").where("value <> '' and value not like '%Segment-Number: 2%'")
    text.select(F.concat(F.lit("WARC/1.1\r\n"), "value").alias("value")).write.option("lineSep", "\r\n").text(f"{workdir}/short")
    with pytest.raises(Exception, match="lacks a segment"):
        warc.read_archive(spark, f"{workdir}/short").collect()
