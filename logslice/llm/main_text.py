"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of text slots, each named by the elements around
it. Repeated runs of slots fold into one group, so pages of one template have
few different streams, whatever their length. The streams of a host are then
aligned one after the other: what they share stays, a mismatch becomes an
optional part, and a text that differs becomes a slot. The result is a
regular expression without unions, the host's wrapper. It tells which slots
carry the article; these are read from every page of the host, without the
texts that belong to the template.

Only different streams are gathered, first by parts of a host and then by
host, so a host with a large part of all pages is no heavier than others.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.llm.components import settled, small

#: Elements inside a line of text; all others start and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style noscript template iframe svg math object canvas textarea head title".split())
#: Elements, and words in class, id and role, that mark what surrounds an article.
AROUND = frozenset("""nav footer aside form button select dialog menu ad ads advert advertisement adverts banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disclaimer login modal navbar navigation newsletter notice notices
    pagination popup promo promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split())
ARTICLE = frozenset(("article", "main"))

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*>""", re.S)
#: A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^>]*\Z")
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
#: A template's constant text must be seen on so many different pages to count as such.
CONSTANT_PAGES = 3


class Part(NamedTuple):
    """One step of a wrapper: slots that follow each other, whether they may be missing or repeat, and a constant text.

    ``seen`` is the number of different pages that have the part.
    """

    slots: tuple[str, ...]
    optional: bool
    repeated: bool
    constant: int | None
    seen: int = 1


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big")


class Element:
    """An open element: its name, its label, how much text it holds, and which of the page's first article and heading."""

    __slots__ = ("name", "label", "size", "holds")

    def __init__(self, name: str, label: str) -> None:
        self.name, self.label, self.size, self.holds = name, label, 0, set()


def _around(label: str) -> bool:
    return any(w in AROUND for w in label.split("."))


def text_slots(html: str) -> list[tuple[str, str]]:
    """The non-empty blocks of text in page order, each with the path of elements around it.

    Words such as ``sidebar`` do not mark an element as something around the
    article if it holds the page's first article element or, where there is
    none, most of the text and the first heading: layouts are often named for
    what they lack.
    """
    stack: list[Element] = []
    texts: list[str] = []
    blocks: list[tuple[list[Element], str]] = []
    at, total, first = 0, 0, set()

    def block() -> None:
        nonlocal total
        text = " ".join(unescape("".join(texts)).split())
        texts.clear()
        if text:
            total += len(text)
            for element in stack:
                element.size += len(text)
            blocks.append((list(stack), text))

    while tag := _TAG.search(html, at):
        texts.append(html[at : tag.start()])
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name or name in INLINE:
            continue
        if name == "br":
            texts.append(" ")
            continue
        block()
        if name in VOID:
            continue
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].name == name:
                    del stack[i:]
                    break
        elif name in HIDDEN and not tag[3].endswith("/"):
            if name != "head":
                # Nothing in here is markup of the page, whatever it looks like.
                end = re.compile(rf"</{re.escape(name)}(?![^\s/>])[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        else:
            while stack and (stack[-1].name == "p" or stack[-1].name == name and name in ("li", "dt", "dd", "tr", "td", "th", "option")):
                stack.pop()
            labels = _WORDS.findall(" ".join("".join(x) for x in _LABEL.findall(tag[3])).lower()) if tag[3] else ()
            stack.append(Element(name, ".".join([name, *labels])))
            kind = "article" if name in ARTICLE else name
            if kind in ("article", "h1") and kind not in first:
                first.add(kind)
                for element in stack:
                    element.holds.add(kind)
    texts.append(_CUT_TAG.sub("", html[at:]))
    block()

    def label(element: Element) -> str:
        holds_page = "article" in element.holds if "article" in first else 2 * element.size > total and element.holds == first
        if not holds_page or not _around(element.label):
            return element.label
        return element.name if element.name in ARTICLE else "div"

    return [(">".join(map(label, elements)), text) for elements, text in blocks]


def fold(slots: list[tuple[str, int]], longest: int = 6) -> list[Part]:
    """Runs of slots that repeat become one part; ``slots`` are paths with a hash of their text."""
    parts, i = [], 0
    paths = [p for p, _ in slots]
    while i < len(paths):
        for size in range(1, longest + 1):
            end = i + size
            while end + size <= len(paths) and paths[end : end + size] == paths[i : i + size]:
                end += size
            if end > i + size:
                parts.append(Part(tuple(paths[i : i + size]), False, True, None))
                i = end
                break
        else:
            parts.append(Part((paths[i],), False, False, slots[i][1]))
            i += 1
    return parts


def align(left: list[Part], right: list[Part]) -> list[Part]:
    """One wrapper for two: common parts in order, all others optional."""
    n, m = len(left), len(right)
    common = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        for j in range(m - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if left[i].slots == right[j].slots else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < n or j < m:
        if i < n and j < m and left[i].slots == right[j].slots:
            a, b = left[i], right[j]
            out.append(Part(a.slots, a.optional or b.optional, a.repeated or b.repeated, a.constant if a.constant == b.constant else None, a.seen + b.seen))
            i, j = i + 1, j + 1
        elif j == m or i < n and common[i + 1][j] >= common[i][j + 1]:
            out.append(left[i]._replace(optional=True))
            i += 1
        else:
            out.append(right[j]._replace(optional=True))
            j += 1
    return out


class ArticleSlots(NamedTuple):
    """Paths of slots in and outside article elements, and the template's texts outside them, each as its hash and path."""

    inside: list[str]
    outside: list[str]
    template: list[str]


def article_slots(wrapper: list[Part]) -> ArticleSlots:
    """The slots that can carry the article: those outside everything that surrounds articles.

    Outside article elements, a text that several pages have, and that is the
    same on all pages with its part, belongs to the template. Other texts at
    the same path are still the article's.
    """
    found, template = (set(), set()), set()
    for part in wrapper:
        for slot in part.slots:
            elements = slot.split(">")
            inside = any(e.split(".")[0] in ARTICLE for e in elements)
            around = any(map(_around, elements))
            if around or not inside and any(e.split(".")[0] == "header" for e in elements):
                continue
            if part.constant is not None and not inside and part.seen >= CONSTANT_PAGES:
                template.add(f"{part.constant} {slot}")
            found[inside].add(slot)
    return ArticleSlots(sorted(found[True]), sorted(found[False]), sorted(template))


def _line(part: Part) -> str:
    return f"{int(part.optional)}{int(part.repeated)} {'' if part.constant is None else part.constant} {' '.join(part.slots)}"


def _encode(wrapper: list[Part]) -> str:
    return "\n".join(f"{p.seen} {_line(p)}" for p in wrapper)


def _decode(text: str) -> list[Part]:
    parts = []
    for line in text.split("\n") if text else ():
        seen, flags, constant, slots = line.split(" ", 3)
        parts.append(Part(tuple(slots.split(" ")), flags[0] == "1", flags[1] == "1", int(constant) if constant else None, int(seen)))
    return parts


def _stream(html: Column) -> Column:
    """The folded slots of a page, and a hash of all its text that tells different pages apart."""

    @F.arrow_udf("wrapper string, page long")
    def stream(column: pa.Array) -> pa.Array:
        wrappers, pages = [], []
        for h in column.to_pylist():
            slots = text_slots(h or "")
            wrappers.append("\n".join(map(_line, fold([(p, text_hash(t)) for p, t in slots]))))
            pages.append(text_hash("\n".join(t for _, t in slots)) >> 1)
        return pa.StructArray.from_arrays([pa.array(wrappers, pa.string()), pa.array(pages, pa.int64())], ["wrapper", "page"])

    return stream.asNondeterministic()(html)


def _aligned(streams: DataFrame, keys: list[str]) -> DataFrame:
    """Wrappers of groups of streams."""

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("wrapper")
        wrapper = _decode(rows["wrapper"].iloc[0])
        for other in rows["wrapper"].iloc[1:]:
            wrapper = align(wrapper, _decode(other))
        return rows.iloc[:1][keys].assign(wrapper=_encode(wrapper))

    schema = ", ".join(f"{k} {streams.schema[k].dataType.simpleString()}" for k in keys)
    return streams.groupBy(*keys).applyInPandas(infer, f"{schema}, wrapper string")


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(host, wrapper)``: the wrapper of each host."""
    streams = pages.select(host_of(F.col(url)).alias("host"), _stream(F.col(html)).alias("s")).select("host", "s.*").distinct()
    streams = streams.groupBy("host", "wrapper").agg(F.count("*").alias("pages"))
    # Constants of single texts would keep almost every page apart: those of one shape are merged by Spark first.
    shape = F.regexp_replace("wrapper", r"(?m)^(\d\d) \d+ ", "$1  ")
    lines = F.split("wrapper", "\n")
    streams = streams.where("wrapper <> ''").select("host", shape.alias("shape"), "pages", F.posexplode(lines).alias("at", "line"))
    merged = streams.groupBy("host", "shape", "at").agg(F.min("line").alias("a"), F.max("line").alias("b"), F.sum("pages").alias("n"))
    line = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.regexp_replace("a", r"^(\d\d) \d+ ", "$1  "))
    line = F.concat_ws(" ", F.col("n").cast("string"), line)
    merged = merged.groupBy("host", "shape").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", line.alias("line")))), lambda x: x["line"]), "\n").alias("wrapper")
    )
    parts = merged.select("host", F.pmod(F.xxhash64("shape"), F.lit(64)).alias("part"), "wrapper")
    return _aligned(_aligned(parts, ["host", "part"]).drop("part"), ["host"])


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _article(html: Column, slots: Column) -> Column:
    """Text in the article elements of a page if it has some, else in the host's other slots."""

    @F.arrow_udf("string")
    def article(pages: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for page, slots in zip(pages.to_pylist(), wanted.to_pylist()):
            inside, outside, template = (frozenset(slots[k]) if slots else frozenset() for k in ArticleSlots._fields)
            texts = text_slots(page or "")
            chosen = [text for path, text in texts if path in inside]
            if not chosen:
                chosen = [text for path, text in texts if path in outside and not (template and f"{text_hash(text)} {path}" in template)]
            out.append("\n".join(chosen))
        return pa.array(out, pa.string())

    return article.asNondeterministic()(html, slots)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Every page with one more column ``main_text``: blocks of the article in page order, one a line.

    White space within a block is one space. A null page, and one without an
    article, has an empty text. Pages without a host share one wrapper. A
    column already named ``main_text`` is replaced.
    """

    @F.arrow_udf("inside array<string>, outside array<string>, template array<string>")
    def slots(wrappers: pa.Array) -> pa.Array:
        found = [article_slots(_decode(w))._asdict() for w in wrappers.to_pylist()]
        return pa.array(found, pa.struct([(k, pa.list_(pa.string())) for k in ArticleSlots._fields]))

    wrappers = settled(infer_wrappers(pages, url, html))
    wrappers = settled(wrappers.select(F.col("host").alias("_host"), slots("wrapper").alias("_slots")))
    joined = pages.join(small(wrappers, 100_000), host_of(F.col(url)) == F.col("_host"), "left")
    return joined.withColumn("main_text", _article(F.col(html), F.col("_slots"))).drop("_host", "_slots")
