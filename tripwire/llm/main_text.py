"""Extracts the main text of web pages by deducing the template of their site.

Pages of one host are made from a template: markup and wordings that come back on
page after page, with slots between them that are filled anew.  The tokens of a
page are its elements, each named by its path from the root, and its wordings, each
with the path where it stands.  Tokens that occur equally often on each page form an
equivalence class; as paths contain their ancestors', classes nest like the elements
do.  Wordings in a class with elements belong to the template, and what is left are
the slots.  The slots that the markup calls menus, adverts, comments and the like are
dropped, and so is what lies outside an article, if the page has one.

Only sums of hashes stand for the occurrences, so a host may have any number of pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import text as tx
from tripwire.session import materialize, stored

#: Pages with the same token before it can be part of a template.
MIN_PAGES = 5
#: Pages of one host that meet its template in one task.
HOST_PAGES = 5_000

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)> | <[a-zA-Z/!?][^<>]*>""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))|([^\s=/"']+)""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is no text of the page.
RAW = frozenset("script style template noscript iframe textarea title svg object".split())
#: Elements that are never part of an article.
ASIDE = frozenset("head nav footer aside form menu dialog select button".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr input link meta param source track".split())
#: Words in a class, id or role that say that an element is no part of an article.
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar complementary
    menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar search masthead footer contentinfo copyright
    cookie cookies consent gdpr notice alert popup modal overlay dialog newsletter subscribe signup login form
    comment comments reply replies respond disqus share sharing social related recommended widget hidden""".split()
)
#: Values of a class, id, role or itemprop that mark the article itself.
ARTICLE_NAMES = frozenset("main article articlebody article-body article-content entry-content post-content post-body story-body main-content".split())


class Element(NamedTuple):
    """What the tag says about an element."""

    label: str
    aside: bool
    article: bool
    header: bool


class Block(NamedTuple):
    """A run of text between two block elements."""

    path: str
    text: str
    article: bool
    linked: int


@lru_cache(20_000)
def _element(tag: str, attributes: str) -> Element:
    named, label, hidden = [], [], False
    for name, *values, alone in _ATTRIBUTE.findall(attributes):
        hidden |= (alone or name).lower() == "hidden"
        if name.lower() in {"class", "id", "role", "itemprop"}:
            names = unescape("".join(values)).split()
            named += names
            # an id may number the page
            label += [re.sub(r"\d+", "", n) for n in names] if name.lower() == "id" else names
    # "no-sidebar" and "with-ads" speak of the page
    words = [w for w in ([x.lower() for x in _WORD.findall(name)] for name in named) if not {"no", "has", "with", "without"} & set(w)]
    said = {x for w in words for x in w}
    root = tag in {"html", "body"}
    return Element(
        ".".join([tag, *sorted(label)]),
        not root and (tag in ASIDE or hidden or bool(said & ASIDE_WORDS)),
        not root and (tag in {"article", "main"} or any(n.lower() in ARTICLE_NAMES for n in named)),
        not root and (tag == "header" or "header" in said),
    )


def parse_page(html: str) -> tuple[list[Block], Counter]:
    """The blocks of text of a page that may be content, and how often each element path occurs.

    Unclosed elements end with the one around them; a paragraph, list item or cell
    also ends where the next begins.  Whatever stands after an unclosed comment or
    script is part of it."""
    blocks, paths = [], Counter()
    open_tags = [("", "", False, False)]  # tag, path, in an article, dropped
    pieces, linked, link, at = [], 0, False, 0

    def flush():
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(open_tags[-1][1], text, open_tags[-1][2], linked))
        pieces.clear()
        linked = 0

    def add(piece):
        nonlocal linked
        if piece and not open_tags[-1][3]:
            piece = unescape(piece)
            pieces.append(piece)
            linked += len(piece) if link else 0

    while found := _TAG.search(html, at):
        add(html[at : found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            link = not found["end"] if tag == "a" else link
            continue
        if tag in RAW and not found["end"]:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        flush()
        if found["end"]:
            if any(x[0] == tag for x in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
            continue
        if tag in VOID:
            continue
        if open_tags[-1][0] == "p" or (open_tags[-1][0] == tag and tag in {"li", "td", "th", "tr", "dt", "dd", "option"}):
            open_tags.pop()
        _, path, article, dropped = open_tags[-1]
        element = _element(tag, found["attributes"])
        path = f"{path}/{element.label}"
        paths[path] += 1
        dropped |= element.aside or (element.header and not article)
        open_tags.append((tag, path, article or element.article, dropped))
    add(html[at:])
    flush()
    return blocks, paths


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The article of a page, one line per block, without the wordings in ``template``."""
    blocks, _ = parse_page(html)
    blocks = [b for b in blocks if not template or _token(b.path, b.text) not in template]
    if any(b.article for b in blocks):
        return "\n".join(b.text for b in blocks if b.article)
    # a list whose text is mostly links is a menu
    size, linked = Counter(), Counter()
    for b in blocks:
        size[b.path] += len(b.text)
        linked[b.path] += b.linked
    return "\n".join(b.text for b in blocks if 2 * linked[b.path] <= size[b.path])


def _token(path: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs on each page, and a hash of the page's text."""
    for batch in tx.slices(batches, "html"):
        rows = []
        for host, page, html in zip(batch.column("host").to_pylist(), batch.column("page").to_pylist(), batch.column("html").to_pylist()):
            blocks, paths = parse_page(html or "")
            content = _token("", "\n".join(b.text for b in blocks))
            wordings = Counter(_token(b.path, b.text) for b in blocks)
            rows += [(host, page, content, _token(path), True, n) for path, n in paths.items()]
            rows += [(host, page, content, token, False, n) for token, n in wordings.items()]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
        columns = zip(*rows) if rows else [()] * 6
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["host", "page", "content", "token", "element", "n"])


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, wordings): tokens of the wordings that belong to each host's template.

    ``pages`` has host, page (a number of its own for each) and html.  A wording
    belongs to the template if at least ``MIN_PAGES`` pages with different texts have
    it, and some element occurs exactly as often as it does on every page."""
    tokens = pages.mapInArrow(_tokens, "host string, page long, content long, token long, element boolean, n long")
    # the occurrence vector, as two sums that no order of the pages changes
    mark = F.xxhash64("page", "n")
    vectors = tokens.groupBy("host", "token", "element").agg(
        F.sum(F.shiftrightunsigned(mark, 33)).alias("low"),
        F.sum(F.xxhash64(mark).bitwiseAND(0x7FFFFFFF)).alias("high"),
        F.count("*").alias("pages"),
        (F.min("content") != F.max("content")).alias("varied"),
    )
    frequent = vectors.where((F.col("pages") >= MIN_PAGES) & F.col("varied"))
    classes = frequent.groupBy("host", "low", "high", "pages").agg(
        F.bool_or("element").alias("structured"), F.collect_list(F.when(~F.col("element"), F.col("token"))).alias("wordings")
    )
    return classes.where("structured AND size(wordings) > 0").groupBy("host").agg(F.flatten(F.collect_list("wordings")).alias("wordings"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has page_id, url and html.  Pages are compared with others of the host
    in their url; a page without one, or on a host with few pages, is judged by its
    own markup alone.  Character references are decoded, white space within a block
    becomes one space, and blocks are joined by line ends.

    Returns the columns of ``pages`` without html, then text (empty if there is none)
    and n_chars.  A null html counts as empty.  Columns called text or n_chars are
    replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in {"html", "text", "n_chars"}]
    host = F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    packed = pages.select(host.alias("host"), F.xxhash64("page_id", "url").alias("page"), F.coalesce("html", F.lit("")).alias("html"), F.struct(*tx.quoted(kept)).alias("row"))
    templates = materialize(site_templates(packed.where("host != ''").select("host", "page", "html")))
    # a large host is spread over parts, each of which gets a copy of its template
    parts = pages.count() // HOST_PAGES + 1
    packed = packed.withColumn("part", F.pmod("page", F.lit(parts)))
    copies = stored(packed.select("host", "part").distinct().join(templates, "host"), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "html"):
            found = [main_text(html, frozenset(template or ())) for html, template in zip(batch.column("html").to_pylist(), batch.column("wordings").to_pylist())]
            yield pa.record_batch([batch.column("row"), pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())], ["row", "text", "n_chars"])

    joined = packed.join(copies, ["host", "part"], "left").select("row", "html", "wordings")
    found = joined.mapInArrow(run, tx.result_schema(joined, ["row"], "text string, n_chars long"))
    return found.select("row.*", "text", "n_chars")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html"))
