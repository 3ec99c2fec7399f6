"""Main text of web pages by wrappers inferred from pages of the same host.

A page is read as a stream of text blocks, each with the elements around it.  Blocks or groups of blocks that
follow each other again and again become a repeated group, which makes the streams of one host nearly equal.
They are then aligned one after the other: what both have stays, what only one has becomes optional, and texts
that differ become slots.  The result is an expression without alternatives, the host's wrapper, such as
``(nav.ul.li)+ div.ad article.h1 (article.p)+ (aside)? footer``.  Wrappers of parts of a host align the same
way, so tasks infer them on their own pages first and no host's pages are gathered.

Template is told by elements and class names: menus, headers, footers, sidebars, notices, adverts, forms and
comments.  Names of a page's layout, such as ``has-sidebar``, don't count, nor does any name of an article element
or, where no article stands outside such elements, of those around it.  The host's wrapper tells the rest: a text
that every page of the host has at the same place is template, and a slot, where texts differ, is content.

A page's main text is all that its article and main elements hold, which stays whole even where pages share it.  If the
slots outside them hold more, these elements are mere teasers or notes, and the text of the slots belongs to it, too.
A page without text in such elements consists of its slots; but if shared texts make up half of it or more, the pages
are copies of one text, which is kept whole.  Pages without text, NULL and empty ones give the empty text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from html import unescape
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import batch, ready, stored, strings
from tarmac.llm.urls import url_host

GROUP_BLOCKS = 6       # longest group of blocks looked for as a repeated one

_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "annotation", "select", "object", "canvas", "audio", "video"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "label", "mark", "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "msub", "msup", "mtext", "q", "s", "semantics", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_LEAVES = {"p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "td", "th", "tr", "dt", "dd", "hr", "option", "meta", "link", "base", "input", "param",
           "source", "track", "area", "col", "embed", "html", "body", "tbody", "thead", "tfoot"}
_TEMPLATE_ELEMENTS = {"head", "nav", "footer", "aside", "form", "menu", "button", "dialog", "fieldset"}
_TEMPLATE_NAMES = re.compile(
    r"(?:^|[-_])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|popup|modal|sidebar|side|menu|nav|"
    r"navigation|navbar|breadcrumbs?|masthead|footer|comments?|replies|respond|disqus|share|sharing|social|related|recommended|"
    r"newsletter|subscribe|signup|login|search|widget|pagination|pager|tags|copyright)(?:$|[-_])", re.I)
_BARE_NAME = re.compile(r"^[\"']?(?:ads?|adverts?|comments?|respond|disqus_thread|share|sidebar|sponsored|footer|related|newsletter)[\"']?$", re.I)
_HEADER_NAMES = re.compile(r"(?:^|[-_])header(?:$|[-_])", re.I)
_ARTICLE_HEADER = re.compile(r"^(?:entry|post|article|story)[-_]+header$", re.I)
# Names that tell how a page is laid out, such as has-sidebar or comments-open.
_LAYOUT_NAMES = re.compile(r"^(?:has|with|without|no)[-_]|[-_](?:open|closed|enabled|disabled)$", re.I)
_MAIN = {"article", "main"}
_ARTICLE = re.compile(r"(?:^|(?<=\.))(?:article|main)(?:\..*|$)")
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def _element(name: str, attributes: str, around: list[str]) -> str:
    """An element's name, marked with ``!`` if it or its class names belong to the template; a header within an article doesn't."""
    if name in _MAIN:
        return name
    found = _NAMES.findall(attributes) if "=" in attributes else []
    if not _MAIN.isdisjoint(around):
        # An article's own words make the ids of its headings and sections, and names within a line, such as share-price.
        # There only a bare name is a sign, and none on a heading or section.
        found = [(kind, n) for kind, n in found if (kind.lower() != "id" and name not in _INLINE)
                 or (name not in _LEAVES and name != "section" and _BARE_NAME.search(n))]
    names = [n for _, value in found for n in value.strip("\"'").split()]
    names = [n for n in names if not _LAYOUT_NAMES.search(n)]
    header = (name == "header" or any(map(_HEADER_NAMES.search, names))) and _MAIN.isdisjoint(around) and not any(map(_ARTICLE_HEADER.search, names))
    return name + "!" * (name in _TEMPLATE_ELEMENTS or any(map(_TEMPLATE_NAMES.search, names)) or header)


def blocks(page: str) -> list[tuple[str, str]]:
    """(elements around it, text) of each block with text, in page order."""
    found: list[tuple[str, str]] = []
    around: list[str] = []
    leaf, text, at = "", [], 0

    def close() -> None:
        if text and (joined := " ".join("".join(text).split())):
            found.append((".".join([*around, leaf] if leaf else around), joined))
        text.clear()

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            text.append(unescape(page[at: tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}(?![A-Za-z0-9:-])[^>]*+(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        element = _element(name, tag[3], around)
        if name == "br":
            text.append(" ")
        elif name in _INLINE and not element.endswith("!") and not (tag[1] and name + "!" in around):
            continue
        else:
            close()
            if name in _LEAVES:
                leaf = "" if tag[1] else element
            elif not tag[1]:
                leaf = ""
                around.append(element)
            else:
                leaf = ""
                for k in range(len(around) - 1, -1, -1):
                    if around[k].rstrip("!") == name:
                        del around[k:]
                        break
    if "<" not in (rest := page[at:]) or not re.match(r"</?[A-Za-z]", rest[rest.rfind("<"):]):
        text.append(unescape(rest))
    close()
    return found


@dataclass
class Part:
    """A block or repeated group of a wrapper; ``fixed`` has hashes of the texts that every page has there."""
    key: str
    repeated: bool
    optional: bool
    fixed: set[int]


def fold(page: list[tuple[str, str]]) -> list[tuple[str, bool, list[str]]]:
    """(key, repeated, texts) with runs of equal blocks, then of equal groups, made one."""
    parts = [(key, len(texts) > 1, texts) for key, run in groupby(page, lambda b: b[0]) for texts in [[t for _, t in run]]]
    for size in range(2, GROUP_BLOCKS + 1):
        k = 0
        while k + 2 * size <= len(parts):
            keys, end = [p[0] for p in parts[k: k + size]], k + size
            while [p[0] for p in parts[end: end + size]] == keys:
                end += size
            if end > k + size:
                parts[k:end] = [(" ".join(keys), True, [t for p in parts[k:end] for t in p[2]])]
            k += 1
    return parts


def align(one: list[Part], two: list[Part]) -> list[Part]:
    """The wrapper of all pages that either wrapper describes.

    What only some pages have between two parts that all have becomes optional, each kind of block once.  So a wrapper
    grows with the kinds of blocks of its host and not with the number of pages.
    """
    out: list[Part] = []
    for kind, a, b, c, d in SequenceMatcher(None, [p.key for p in one], [p.key for p in two], False).get_opcodes():
        if kind == "equal":
            out += [Part(x.key, x.repeated or y.repeated, x.optional or y.optional, x.fixed & y.fixed)
                    for x, y in zip(one[a:b], two[c:d], strict=True)]
        else:
            out += [Part(x.key, x.repeated, True, set()) for x in one[a:b] + two[c:d]]
    merged: list[Part] = []
    for optional, run in groupby(out, lambda p: p.optional):
        if optional:
            kinds: dict[str, Part] = {}
            for p in run:
                kinds[p.key] = Part(p.key, p.repeated or p.key in kinds, True, set())
            run = kinds.values()
        merged += run
    return merged


def skeleton(wrapper: list[Part]) -> list[Part]:
    """The parts that every page has; all else is a slot."""
    return [p for p in wrapper if not p.optional]


def wrapper_of(page: str) -> list[Part]:
    return [Part(key, repeated, False, {crc32(t.encode("utf-8", "replace")) for t in texts}) for key, repeated, texts in fold(blocks(page))]


def expression(wrapper: list[Part]) -> str:
    return " ".join(f"({p.key}){'+' if p.repeated else ''}{'?' if p.optional else ''}" if p.repeated or p.optional else p.key for p in wrapper)


def _packed(wrapper: list[Part]) -> str:
    return json.dumps([[p.key, p.repeated, p.optional, sorted(p.fixed)] for p in wrapper])


def _unpacked(packed: str) -> list[Part]:
    return [Part(k, r, o, set(f)) for k, r, o, f in json.loads(packed)]


def _infer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a task's rows: (host, pages, a page or a packed wrapper)."""
    known: dict[str, tuple[int, list[Part]]] = {}
    for b in batches:
        for host, pages, content in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strings(b.column(2)), strict=True):
            new = _unpacked(content) if pages else wrapper_of(content)
            count, old = known.get(host, (0, []))
            known[host] = (count + max(1, pages), align(old, new) if count else new)
    yield pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), pa.array([n for n, _ in known.values()], pa.int64()),
                                      pa.array([_packed(w) for _, w in known.values()], pa.string())], names=["host", "pages", "wrapper"])


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(host, pages, wrapper)`` of every host; rows without a host share the empty one."""
    ready(pages.sparkSession)
    schema = "host string, pages long, wrapper string"
    parts = pages.select(url_host(url).alias("host"), F.lit(0).cast("long").alias("pages"), F.col(html).alias("wrapper")).mapInArrow(_infer, schema)
    return parts.repartition("host").mapInArrow(_infer, schema)


def _shared(found: list[tuple[str, str]], wrapper: list[Part]) -> list[bool]:
    """For each block of a page whether every page of the host has its text there."""
    parts, fixed = fold(found), {}
    for a, b, size in SequenceMatcher(None, [p.key for p in wrapper], [p[0] for p in parts], False).get_matching_blocks():
        fixed |= {b + k: wrapper[a + k].fixed for k in range(size)}
    return [crc32(text.encode("utf-8", "replace")) in fixed.get(k, ()) for k, (_, _, texts) in enumerate(parts) for text in texts]


def main_text(page: str, wrapper: list[Part]) -> str:
    """The page's main text as its elements and the host's wrapper, or the skeleton of it, tell."""
    found = blocks(page)
    inner = [_ARTICLE.search(key) for key, _ in found]
    article = [bool(within) and "!" not in key for (key, _), within in zip(found, inner, strict=True)]
    outside = [not within and "!" not in key for (key, _), within in zip(found, inner, strict=True)]
    if any(article) and not any(outside):
        return " ".join(text for (_, text), kept in zip(found, article, strict=True) if kept)
    shared = _shared(found, wrapper) if any(p.fixed for p in wrapper) else [False] * len(found)
    if any(article):
        slots = [o and not same for o, same in zip(outside, shared, strict=True)]
        chars = [sum(len(text) for (_, text), k in zip(found, kept, strict=True) if k) for kept in (article, slots)]
        return " ".join(text for (_, text), a, s in zip(found, article, slots, strict=True) if a or s and chars[1] > chars[0])
    # Here every article lies in an element that looks like template, so that one says nothing about it.
    kept = [(text, same and not within) for (key, text), within, same in zip(found, inner, shared, strict=True) if "!" not in (within[0] if within else key)]
    own = sum(len(text) for text, same in kept if not same)
    template = 2 * own > sum(len(text) for text, _ in kept)
    return " ".join(text for text, same in kept if not (same and template))


def _skeletons(wrappers: DataFrame) -> DataFrame:
    """(host, packed skeleton); pages carry no more of their host's wrapper than what tells template from slots."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([_packed(skeleton(_unpacked(w))) for w in b.column(1).to_pylist()], pa.string())],
                                             names=["host", "wrapper"])

    return wrappers.select("host", "wrapper").mapInArrow(run, "host string, wrapper string")


def extract(pages: DataFrame, wrappers: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, url, text)`` of every row."""
    ready(pages.sparkSession)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[Part]] = {}
        for b in batches:
            texts = []
            for page, packed in zip(strings(b.column(2)), b.column(3).to_pylist(), strict=True):
                if packed not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[packed] = _unpacked(packed) if packed else []
                texts.append(main_text(page, known[packed]))
            yield batch(schema, [b.column(0), b.column(1), texts])

    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), url_host(url).alias("host"))
    return (rows.join(_skeletons(stored(wrappers, "wrappers")), "host", "left").select("page_id", "url", "html", "wrapper")
            .mapInArrow(run, "page_id long, url string, text string"))
