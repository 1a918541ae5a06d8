"""Main text of web pages.

A parser turns each page into blocks of text and leaves out what markup names as
menus, adverts, forms and the like. Where a page marks its article, that is the
main text. Elsewhere the host decides: the token streams of its pages are put into
suffix arrays, substrings that repeat on a good part of its distinct pages are
boilerplate, and the runs of blocks that they don't cover are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import join_narrow, slices
from fundlake.sources.store import materialize

#: Tokens of a repeated substring, at least.
REPEAT = 8

#: A repeated substring is boilerplate if it lies on this share of the host's distinct
#: pages and on this many. What only two pages share may be one article with a new date.
SHARE, PAGES = 0.25, 3

#: Tokens put into one suffix array, about.
ARRAY_TOKENS = 1_000_000

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
DROPPED = frozenset(
    "nav header footer aside form script style noscript template button select textarea iframe object svg canvas "
    "audio video dialog menu head title".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu menubar".split())
#: Words in a class or id that name a part of the page which isn't its article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar nav navbar navigation menu "
    "breadcrumb breadcrumbs footer header masthead cookie cookies consent notice notices comment comments disqus reply "
    "replies share sharing social related newsletter subscribe subscription popup modal login signup pagination pager".split()
)
ARTICLE_NAMES = frozenset("articlebody article-body article-content post-content entry-content main-content".split())
_NAME = re.compile("[a-z]+")


def names_dropped(tag: str, named: str) -> bool:
    """Whether a class or id names a dropped part: as a whole word, or as half of
    a two-part one such as ``site-header``. Longer ones often describe wrappers."""
    for word in named.split():
        if word in DROPPED_NAMES:
            return True
        parts = _NAME.findall(word)
        if tag != "article" and len(parts) == 2 and parts[0] not in ("has", "with", "no") and not DROPPED_NAMES.isdisjoint(parts):
            return True
    return False


class PageParser(HTMLParser):
    """Collects ``(level, text)`` blocks: level 2 in an article, 1 in the main
    part, else 0. White space within a block, line breaks included, becomes one
    space."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, bool, int]] = []
        self.count: dict[str, int] = {}
        self.dropped, self.level = 0, 0
        self.paragraph: int | None = None  # place of an open <p> that a new block ends

    def end_block(self) -> None:
        if self.text:
            if joined := " ".join("".join(self.text).split()):
                self.blocks.append((self.level, joined))
            self.text = []

    def leave(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, drop, self.level = self.open.pop()
            self.count[tag] -= 1
            self.dropped -= drop
        if self.paragraph is not None and self.paragraph >= depth:
            self.paragraph = None

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            if tag == "body":
                self.leave(min(len(self.open), 1 if self.open and self.open[0][0] == "html" else 0))
            elif self.paragraph is not None:
                self.leave(self.paragraph)
            self.paragraph = len(self.open) if tag == "p" else None
        if tag in VOID:
            return
        given = {k: (v or "").lower() for k, v in attrs}
        named = given.get("class", "") + " " + given.get("id", "")
        level = 0
        if tag == "article" or given.get("itemprop") == "articlebody" or not ARTICLE_NAMES.isdisjoint(named.split()):
            level = 2
        elif tag == "main" or given.get("role") == "main":
            level = 1
        drop = tag in DROPPED or given.get("role") in DROPPED_ROLES or "hidden" in given
        if not drop and tag not in ("html", "body") and (level == 0 or tag == "article"):
            drop = names_dropped(tag, named)
        self.open.append((tag, drop, self.level))
        self.count[tag] = self.count.get(tag, 0) + 1
        self.dropped += drop
        self.level = max(self.level, level)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if self.count.get(tag):
            depth = len(self.open) - 1
            while self.open[depth][0] != tag:
                depth -= 1
            self.leave(depth)

    def handle_data(self, data):
        if not self.dropped:
            self.text.append(data)


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The blocks of the page's best-marked part, and whether any part is marked."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    best = max((level for level, _ in parser.blocks), default=0)
    return [text for level, text in parser.blocks if level == best], best > 0


def prefix_groups(streams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array of token streams laid end to end, up to ``REPEAT`` tokens
    deep, by prefix doubling: stream and position of each suffix in sorted order,
    and where each group of equal prefixes begins. Suffixes with fewer tokens left
    in their stream are left out."""
    tokens = np.concatenate(streams)
    stream = np.repeat(np.arange(len(streams)), [len(s) for s in streams])
    place = np.arange(len(tokens)) - np.repeat(np.cumsum([0] + [len(s) for s in streams[:-1]]), [len(s) for s in streams])
    if len(tokens) < REPEAT:
        return np.empty(0, int), np.empty(0, int), np.empty(0, int)
    rank, width = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while width < REPEAT:
        rank = np.unique(rank[:-width] * len(tokens) + rank[width:], return_inverse=True)[1].astype(np.int64)
        width *= 2
    whole = np.flatnonzero(stream[: len(rank)] == stream[REPEAT - 1 :][: len(rank)])
    order = whole[np.argsort(rank[whole], kind="stable")]
    return stream[order], place[order], np.flatnonzero(np.diff(rank[order], prepend=-1))


def host_prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``prefix, row, at``: for pages ``row, host, blocks``, each prefix of
    ``REPEAT`` tokens as a number that also depends on the host, with the first
    places of its pages. Suffix arrays cover a batch of one host's pages."""
    for batch in batches:
        for host, pages in batch.groupby("host"):
            streams = [np.array([xxhash.xxh64_intdigest(w) for b in blocks for w in b.split()], np.uint64) for blocks in pages["blocks"]]
            rows, held, start = pages["row"].to_numpy(), 0, 0
            for end, stream in enumerate(streams, 1):
                held += len(stream)
                if held < ARRAY_TOKENS and end < len(streams):
                    continue
                part = streams[start:end]
                own, at, groups = prefix_groups(part)
                key = [xxhash.xxh64_intdigest(host + "\0" + " ".join(map(str, part[own[g]][at[g] : at[g] + REPEAT]))) for g in groups]
                sizes = np.diff(np.append(groups, len(own)))
                yield pd.DataFrame({"prefix": np.repeat(np.array(key, np.uint64).view(np.int64), sizes), "row": rows[start:end][own], "at": at})
                held, start = 0, end


def uncovered(blocks: list[str], repeats: list[int]) -> list[str]:
    """The runs of blocks that repeats don't cover. A block goes only if repeated
    prefixes cover all of it; text isn't cut out of the middle of a block."""
    covered = np.zeros(sum(len(b.split()) for b in blocks), bool)
    for at in repeats:
        covered[at : at + REPEAT] = True
    ends = np.cumsum([len(b.split()) for b in blocks])
    return [b for b, end in zip(blocks, ends) if not covered[end - len(b.split()) : end].all()]


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row; ``text`` joins the blocks by
    an empty line.

    A NULL or empty page, or one without text, gives an empty text; no rows give none. Pages of a host
    with equal blocks count as one, whatever their ``page_id`` and URL, so copies of
    an article don't make boilerplate of it. Pages without a host in their URL count
    as one host's.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 3):
                blocks, marked = zip(*(page_blocks(h or "") for h in batch.column(3).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(blocks, pa.list_(pa.string())), pa.array(marked)],
                    ["row", "page_id", "url", "blocks", "marked"],
                )

    parsed = materialize(
        pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html").mapInArrow(
            parse, f"row long, page_id {dict(pages.dtypes)['page_id']}, url string, blocks array<string>, marked boolean"
        ),
        "parsed_pages",
    )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    loose = parsed.where("not marked and size(blocks) > 0").select("row", "page_id", host.alias("host"), "blocks")
    prefixes = loose.select("row", "host", "blocks").mapInPandas(host_prefixes, "prefix long, row long, at long")
    contents = loose.select("row", F.xxhash64("host").alias("site"), F.xxhash64("blocks").alias("content"))
    sites = contents.select("site", "content").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    holders = prefixes.select("prefix", "row").join(contents, "row").select("prefix", "site", "content").distinct()
    shared = holders.groupBy("prefix", "site").agg(F.count("*").alias("n")).where(F.col("n") >= PAGES)
    repeated = join_narrow(shared, sites, "site", "inner").where(F.col("n") >= SHARE * F.col("pages")).select("prefix")
    covered = prefixes.join(repeated, "prefix").groupBy("row").agg(F.collect_list("at").alias("repeats"))

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [uncovered(b, [] if r is None else r) for b, r in zip(batch["blocks"], batch["repeats"])]
            yield batch[["page_id", "url"]].assign(text=["\n\n".join(k) for k in kept])

    unmarked = parsed.where("not marked").join(covered, "row", "left").select("page_id", "url", "blocks", "repeats")
    cleaned = unmarked.mapInPandas(clean, parsed.selectExpr("page_id", "url", "'' as text").schema)
    texts = parsed.where("marked").select("page_id", "url", F.array_join("blocks", "\n\n").alias("text")).union(cleaned)
    return texts.withColumn("n_chars", F.length("text").cast("long"))
