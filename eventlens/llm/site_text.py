"""The main text of web pages, without what a site repeats on its pages.

Every element of a page is hashed with all that it contains. An element that
recurs on many pages of a host around different articles belongs to the site's
template, such as a menu or a notice, and is deleted. What sites do not repeat
often enough is told by its tag, role or class: menus, footers, forms, adverts,
comments. Of the rest, the article counts, if the page marks one.

Paragraphs, headings and list items inside an article always stay, however many
articles quote them, and copies of one article count as one page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.corpus import materialize, read_table, text_slices

# Different articles around which an element must recur to be a part of the template.
MIN_PAGES = 10

# Comments, tags with their attributes, and other declarations. A quote or tag that never ends goes on to the end.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
                      | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)
                        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
                      | <[!?/][^>]*(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*)"?|'([^']*)'?|([^\s"']++)))?""")
# Elements whose content is no markup.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)|\Z", re.I)
       for name in ("script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes")}

PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote caption figcaption summary tr td th hr".split())
CONTAINERS = set("address article aside body center dd details dialog dir div dl fieldset figure footer form header "
                 "hgroup html main menu nav noscript object ol search section select svg table tbody template tfoot "
                 "thead ul button canvas".split())
BLOCKS = PARAGRAPHS | CONTAINERS
# An open element of these names ends where the named one starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"tr", "td", "th"}, "tbody": {"tr", "td", "th", "thead", "tbody"}, "tfoot": {"tr", "td", "th", "tbody"}}
SPACES = {"br", "td", "th"}

# Never part of an article.
OUTSIDE = set("aside button canvas dialog footer menu nav noscript object search select svg template".split())
ROLES = set("alert banner complementary contentinfo dialog form menu navigation search".split())
REPLIES = set("comment comments disqus related replies reply respond".split())
LABELS = set("ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs consent cookie "
             "cookies footer gdpr login masthead menu nav navbar navigation newsletter notice notices pager pagination "
             "popup promo promoted promotion share sharing sidebar signup social sponsor sponsored subscribe".split())
WHOLE, AROUND = 2, 1


def unwanted(name: str, attributes: str, in_article: bool) -> int:
    """``WHOLE`` if an element goes with all in it, ``AROUND`` if an article inside it stays, else 0."""
    if name in OUTSIDE:
        return WHOLE
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)}
    words = set(re.findall(r"[a-z0-9]+", f"{found.get('class', '')} {found.get('id', '')}"))
    if "hidden" in found or words & REPLIES:
        return WHOLE
    if name in ("html", "body", "main", "article"):
        return 0
    if name == "form" or name == "header" and not in_article or found.get("role") in ROLES or words & LABELS:
        return AROUND
    return 0


class Page:
    """One page's blocks of text, and the hashes of the elements that may be template."""

    def __init__(self, html: str, template: Container[int] = ()):
        self.template = template
        self.blocks: list[tuple[int, str]] = []  # (1 in main, 2 in an article, else 0; text)
        self.elements: set[int] = set()
        self.article = b""
        self._text: list[str] = []
        self._level = 0
        self._open: Counter[str] = Counter()
        self._stack: list[tuple] = []
        self._start("html", "")
        at = 0
        while m := MARKUP.search(html, at):
            self._add(html[at:m.start()])
            at = m.end()
            name = (m["name"] or "").lower()
            if name in RAW and not m["end"]:
                at = RAW[name].search(html, at).end()
            elif name in BLOCKS and m["end"]:
                self._end(name)
            elif name in BLOCKS:
                self._start(name, m["attributes"])
            if name in SPACES:
                self._text.append(" ")
        self._add(html[at:])
        while self._stack:
            self._close()

    @property
    def text(self) -> str:
        """The blocks of the article, else of the main part, else of the page, one on each line."""
        level = max((level for level, _ in self.blocks), default=0)
        return "\n".join(text for at, text in self.blocks if at == level)

    def _add(self, raw: str) -> None:
        if raw:
            self._text.append(unescape(raw))

    def _flush(self) -> None:
        """End a block of text."""
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text = []
            if text:
                self.blocks.append((self._level, text))
                self._stack[-1][-1].append(text.encode("utf-8", "replace"))

    def _start(self, name: str, attributes: str) -> None:
        if self._stack:
            self._flush()
            while self._stack[-1][0] == "p" or self._stack[-1][0] in ENDED_BY.get(name, ()):
                self._close()
        if name == "hr":
            return
        drop = unwanted(name, attributes, self._level > 0)
        self._stack.append((name, len(self.blocks), self._level, drop, []))
        self._open[name] += 1
        self._level = max(self._level, {"article": 2, "main": 1}.get(name, 0))

    def _end(self, name: str) -> None:
        if self._open[name]:
            while self._close() != name:
                pass

    def _close(self) -> str:
        self._flush()
        name, first, level, drop, parts = self._stack.pop()
        self._open[name] -= 1
        digest = blake2b(b"\0".join([name.encode(), *parts]), digest_size=8).digest()
        number = int.from_bytes(digest, "big", signed=True)
        if parts and name not in ("html", "body", "main", "article") and not (level and name in PARAGRAPHS):
            self.elements.add(number)
            if number in self.template:
                drop = WHOLE
        if drop == WHOLE:
            del self.blocks[first:]
        elif drop == AROUND:
            self.blocks[first:] = [b for b in self.blocks[first:] if b[0] > level]
        if self._level > level or not self._stack and not self.article:
            self.article = self.article + digest if self._level > level else digest
        self._level = level
        if self._stack:
            self._stack[-1][-1].append(digest)
        return name


def main_texts(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               min_pages: int = MIN_PAGES) -> DataFrame:
    """``(id_col, url_col, text, n_chars)`` for every page.

    White space within a block is one space, and blocks are lines. A page without html
    or text has an empty text. Pages without a url, or with one that names no host, share a host. Repeated
    pages are pages like any other.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")),
                                    r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                         F.xxhash64(host).alias("host"), F.xxhash64(host, html).alias("page"))

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            rows = []
            for html, host, page in zip(*(part.column(c).to_pylist() for c in ("html", "host", "page"))):
                read = Page(html)
                article = int.from_bytes(blake2b(read.article, digest_size=8).digest(), "big", signed=True)
                rows += [(host, page, article, element) for element in read.elements]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["host", "page", "article", "element"])

    found = materialize(pages.select("html", "host", "page")
                        .mapInArrow(elements, "host long, page long, article long, element long"), "page-elements")
    template = found.groupBy("host", "element", "article").agg(F.lit(1)) \
        .groupBy("host", "element").count().where(F.col("count") >= min_pages).select("host", "element")
    # Bounded by the elements of one page.
    repeated = found.join(template, ["host", "element"]).groupBy("page").agg(F.collect_set("element").alias("template"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [Page(html, set(template or ())).text
                     for html, template in zip(part.column("html").to_pylist(), part.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in ("id", "url"))
    return pages.join(repeated, "page", "left").select("id", "url", "html", "template") \
        .mapInArrow(extract, f"id {id_type}, url {url_type}, text string") \
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages"))
