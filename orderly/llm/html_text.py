"""Main text of web pages.

Markup decides first: scripts, forms, menus, headers, footers, sidebars,
notices, adverts and reader comments are left out, and text inside an article
or main element is kept. A class or id that only contains a telling word, such
as ``related-work``, is a hint. Hinted text and text that no element claims are
judged by the rest of their host. The token streams of the host's pages are compared as in a suffix
array: suffixes that agree in their first ``RUN_TOKENS`` tokens start a long
run, and a run on a real share of the host's pages is boilerplate. Such runs
are cut out, and the rest of their block stays. An article found under several
addresses counts as one page, so it is no repeat of itself. Text inside an article
is compared too, but articles quote each other, so there only a run on most of the
host's pages is cut.

Only whether suffixes agree to that depth matters, so they are grouped by a
hash of those tokens instead of sorted in full. Grouping combines map-side, so
a host with a third of all pages is spread over all tasks. A run on most pages of
a host is on most of them in some batch too, so only runs that are frequent in a
batch of pages are counted over all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm.tables import read_table
from orderly.llm.textbytes import shingles
from orderly.sources.scratch import Scratch

RUN_TOKENS = 8
# A run is boilerplate from so many pages of different content and this share.
LEAST_PAGES = 3
PAGE_SHARE = 0.1
# Text on so many pages and this share cannot be what a page is about.
COMMON_PAGES = 10
COMMON_SHARE = 0.5
PAGES_AT_A_TIME = 256

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg math".split())
_LEFT_OUT = _RAW | frozenset("head nav header footer aside form button select option dialog menu object audio video canvas figcaption".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_MAIN = frozenset(("article", "main"))
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Words of class and id names that mark text around an article.
_AROUND = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar footer header masthead cookie cookies consent notice alert popup modal overlay newsletter"
    " subscribe subscription signup login share sharing social comment comments commentlist disqus respond reply replies"
    " discussion related recommended widget pagination pager toolbar skip".split()
)
# Words that say where such text stands or what holds it, but not what it is about.
_PLACES = frozenset(
    "area article bar block body bottom box btn button buttons card cards center column container content entry floating"
    " form global group icon icons inline inner item items left link links list main module outer page panel post posts"
    " primary reader right row secondary section site slot sticky text thread title top unit user wrap wrapper".split()
)
_STORY = frozenset("article entry post story".split())
# Words of names that describe a page's layout, such as has-sidebar.
_STATES = frozenset("has no with without open closed".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s>\"'][^\s>]*)?)*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]*)))?""")
_NAME_PARTS = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])")
_CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main"
        " menu nav ol p pre section table ul".split()
    ),
    "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
    "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")),
    "option": frozenset(("option",)),
}

OPEN, MAIN, HINTED = 0, 1, 2
KEPT, DOUBTFUL, LEFT_OUT = 0, 1, 2


def _name_says(name: str) -> int:
    """What one class or id says about its element. Only a name made up of
    telling words and places is sure; others may come from a heading's text."""
    parts = {part.lower() for part in _NAME_PARTS.split(name) if part and not part.isdigit()}
    if not parts & _AROUND or parts & _STATES or ("header" in parts and parts & _STORY):
        return KEPT
    return LEFT_OUT if parts <= _AROUND | _PLACES else DOUBTFUL


def _verdict(tag: str, attributes: str, inside_main: bool) -> int:
    """Whether an element holds article text. An article's own header keeps
    its headings, and a heading's id repeats its text."""
    if tag in _LEFT_OUT and not (tag in ("header", "figcaption") and inside_main):
        return LEFT_OUT
    if "=" not in attributes and "hidden" not in attributes.lower():
        return KEPT
    said = KEPT
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), unescape("".join(values))
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return LEFT_OUT
        if name == "role" and value.lower() in _ROLES:
            return LEFT_OUT
        if name == "class" or (name == "id" and tag not in _HEADINGS):
            if tag not in ("body", "html", "main") and not (inside_main and tag in ("header", "h1", "h2")):
                said = max(said, *map(_name_says, value.split() or [""]))
    return said


def blocks(html: str | None) -> list[tuple[int, str]]:
    """Text blocks of a page in order, as ``(kind, text)``. White space in a
    block is one space; blocks without text are left out. If article and main
    elements hold most of the text, only their blocks are returned, as ``MAIN``
    or ``HINTED``; otherwise all are returned as ``OPEN``."""
    html = html or ""
    found: list[tuple[int, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, int, bool]] = []  # tag, verdict, inside main
    verdict, main = KEPT, False
    position = 0

    def flush() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            found.append((OPEN if not main else HINTED if verdict == DOUBTFUL else MAIN, text))

    while position < len(html):
        token = _TOKEN.search(html, position)
        end = token.start() if token else len(html)
        if end > position and verdict != LEFT_OUT:
            parts.append(unescape(html[position:end]))
        if not token:
            break
        position = token.end()
        closing, tag, attributes = token.group(1), (token.group(2) or "").lower(), token.group(3) or ""
        if not tag:
            continue
        if tag not in _INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in _VOID and not attributes.endswith("/"):
            while stack and tag in _CLOSED_BY.get(stack[-1][0], ()):
                stack.pop()
            verdict, main = stack[-1][1:] if stack else (KEPT, False)
            stack.append((tag, max(verdict, _verdict(tag, attributes, main)), main or tag in _MAIN))
            if tag in _RAW:
                close = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, position)
                position = close.start() if close else len(html)
        verdict, main = stack[-1][1:] if stack else (KEPT, False)
    flush()
    declared = [block for block in found if block[0] != OPEN]
    if 2 * sum(len(text) for _, text in declared) >= sum(len(text) for _, text in found):
        return declared
    return [(OPEN, text) for _, text in found]


def _long_runs(texts: Iterable[str], in_article: Iterable[bool]) -> list[np.ndarray]:
    """The hashes of all ``RUN_TOKENS``-token windows of each block in order,
    with none for a shorter block or one outside the article."""
    long = [text if sure and text.count(" ") + 1 >= RUN_TOKENS else "" for text, sure in zip(texts, in_article)]
    return [found.view(np.int64) for found in shingles(long, RUN_TOKENS)]


def _frequent_here(hosts: pd.Series, runs: list[np.ndarray]) -> list[np.ndarray]:
    """The runs on at least ``COMMON_SHARE`` of a host's pages in this batch,
    listed with the first of these pages."""
    listed = [np.empty(0, dtype=np.int64)] * len(runs)
    for places in hosts.reset_index(drop=True).groupby(hosts.to_numpy()).indices.values():
        found = [runs[i] for i in places if len(runs[i])]
        if found:
            values, pages = np.unique(np.concatenate(found), return_counts=True)
            listed[places[0]] = values[pages >= COMMON_SHARE * len(found)]
    return listed


def page_blocks(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host`` and the page's blocks: ``texts``, whether
    each is surely article text (``in_article``), and for each that is not the
    hashes of its ``RUN_TOKENS``-token windows in order (``runs``). ``compared``
    tells whether article text has such windows, and ``frequent`` lists those on
    most of the host's pages in a batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [blocks(html) for html in batch["html"]]
            texts = [[text for _, text in page] for page in found]
            in_article = [[kind == MAIN for kind, _ in page] for page in found]
            runs = [
                [] if all(sure) else [
                    s.view(np.int64).tolist()
                    for s in shingles(["" if kind == MAIN else text for kind, text in page], RUN_TOKENS)
                ]
                for page, sure in zip(found, in_article)
            ]
            inside = [
                np.unique(np.concatenate(_long_runs(*page))) if any(page[1]) else np.empty(0, dtype=np.int64)
                for page in zip(texts, in_article)
            ]
            yield batch[["page_id", "url", "host"]].assign(
                texts=texts, in_article=in_article, runs=runs, compared=[len(r) > 0 for r in inside],
                frequent=_frequent_here(batch["host"], inside),
            )

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    return pages.select("page_id", "url", host.alias("host"), "html").mapInPandas(
        run, "page_id long, url string, host string, texts array<string>, in_article array<boolean>,"
        " runs array<array<long>>, compared boolean, frequent array<long>"
    )


def _contents(pages: DataFrame) -> DataFrame:
    """What every page is about, as ``content``: a hash of its longest block
    that is not on most pages of the host, which copies of an article share."""
    found = pages.select("row", "page_id", "host", F.explode("texts").alias("text")).select(
        "row", "page_id", "host", F.length("text").alias("size"), F.xxhash64("text").alias("content")
    )
    hosts = pages.groupBy("host").agg(F.count_distinct("page_id").alias("pages"))
    common = (
        found.groupBy("host", "content").agg(F.count_distinct("page_id").alias("n"))
        .where(F.col("n") >= COMMON_PAGES).join(hosts, "host")
        .where(F.col("n") >= COMMON_SHARE * F.col("pages")).select("host", "content")
    )
    longest = found.join(common, ["host", "content"], "left_anti").groupBy("row").agg(
        F.max(F.struct("size", "content")).alias("longest")
    )
    return pages.select("row", "host", "runs", F.xxhash64("texts").alias("whole")).join(longest, "row", "left").select(
        "row", "host", "runs", F.coalesce("longest.content", "whole").alias("content")
    )


def _article_windows(pages: DataFrame) -> DataFrame:
    """``row``, ``host``, ``place`` (block and token number in one) and ``hash``
    of every ``RUN_TOKENS``-token window of article text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_A_TIME):
                part = batch.iloc[start : start + PAGES_AT_A_TIME]
                runs = [_long_runs(*page) for page in zip(part["texts"], part["in_article"])]
                sizes = [sum(map(len, page)) for page in runs]
                places = [np.arange(len(r)) + (block << 32) for page in runs for block, r in enumerate(page)]
                yield pd.DataFrame({
                    "row": np.repeat(part["row"].to_numpy(), sizes), "host": np.repeat(part["host"].to_numpy(), sizes),
                    "place": np.concatenate(places), "hash": np.concatenate([r for page in runs for r in page]),
                })

    return pages.select("row", "host", "texts", "in_article").mapInPandas(
        run, "row long, host string, place long, hash long"
    )


def _article_cuts(parsed: DataFrame, scratch: Scratch) -> DataFrame:
    """``row`` and ``place`` of the runs inside articles that are on most of the
    host's pages, whether copies of an article count or not."""
    frequent = scratch.save(parsed.select("host", F.explode("frequent").alias("hash")).distinct())
    pages = parsed.where("compared").join(frequent.select("host").distinct(), "host", "left_semi")
    contents = scratch.save(_contents(pages).select("row", "host", "content"))
    found = scratch.save(_article_windows(pages).join(frequent, ["host", "hash"]))
    hosts = contents.groupBy("host").agg(
        F.count(F.lit(1)).alias("all_pages"), F.count_distinct("content").alias("all_contents")
    )
    common = (
        found.join(contents.select("row", "content"), "row").groupBy("host", "hash")
        .agg(F.count_distinct("row").alias("pages"), F.count_distinct("content").alias("contents"))
        .where(F.col("contents") >= COMMON_PAGES).join(hosts, "host")
        .where((F.col("pages") >= COMMON_SHARE * F.col("all_pages"))
               & (F.col("contents") >= COMMON_SHARE * F.col("all_contents")))
        .select("host", "hash")
    )
    return found.join(common, ["host", "hash"]).select("row", "place")


def _without_runs(pages: DataFrame) -> DataFrame:
    """Cut the runs that start at ``cuts`` (block and token number in one)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, cuts in zip(batch["texts"], batch["cuts"]):
                covered: dict[int, set[int]] = {}
                for cut in cuts.tolist():
                    first = cut & 0xFFFFFFFF
                    covered.setdefault(cut >> 32, set()).update(range(first, first + RUN_TOKENS))
                kept = (
                    " ".join(w for i, w in enumerate(text.split(" ")) if i not in covered[block])
                    if block in covered else text for block, text in enumerate(page)
                )
                texts.append("\n\n".join(filter(None, kept)))
            yield batch[["page_id", "url"]].assign(text=texts)

    return pages.select("page_id", "url", "texts", "cuts").mapInPandas(run, "page_id long, url string, text string")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page: its blocks in
    page order, joined by an empty line.

    A null or empty page gives an empty text. Pages without a host are judged
    together. Pages of the same content count as one when runs are compared.
    """
    scratch = Scratch(pages.sparkSession, "pages")
    parsed = scratch.save(page_blocks(pages).withColumn("row", F.monotonically_increasing_id()))
    # A page without text has nothing to compare, but counts among its host's pages.
    declared = (F.size("in_article") > 0) & F.forall("in_article", lambda sure: sure)
    contents = scratch.save(_contents(parsed.where(~declared)))
    windows = (
        contents.select("row", "host", "content", F.posexplode("runs").alias("block", "hashes"))
        .select("row", "host", "content", "block", F.posexplode("hashes").alias("start", "hash"))
    )
    hosts = contents.groupBy("host").agg(F.count_distinct("content").alias("pages"))
    repeated = (
        windows.groupBy("host", "hash").agg(F.count_distinct("content").alias("n"))
        .where(F.col("n") >= LEAST_PAGES).join(hosts, "host")
        .where(F.col("n") >= PAGE_SHARE * F.col("pages")).select("host", "hash")
    )
    place = F.shiftleft(F.col("block").cast("long"), 32) + F.col("start")
    places = windows.join(repeated, ["host", "hash"]).select("row", place.alias("place"))
    cuts = scratch.save(
        places.union(_article_cuts(parsed, scratch)).groupBy("row").agg(F.collect_list("place").alias("cuts"))
    )
    whole = parsed.join(cuts, "row", "left_anti").select("page_id", "url", F.array_join("texts", "\n\n").alias("text"))
    return whole.union(_without_runs(parsed.join(cuts, "row")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages with its length in code points."""
    return main_text(read_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
