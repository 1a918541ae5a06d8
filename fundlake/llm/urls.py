"""URL verdicts from wildcard rules, all matched at once.

Every rule is a glob over the canonical URL ``.host/path``. The globs are packed
into one bit-parallel automaton: a bit per matched character, several 64-bit
words wide. Reading one character moves the states of all globs with a shift and
two masks, for a whole batch of URLs together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import slices


class SiteRule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


#: The longest fitting site rule decides.
SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)

#: Where no site rule fits, a URL that fits one of these is blocked.
BLOCKED = (
    "*.doubleclick.*/**", "*.adserver.*/**", "*casino*/**", "*-pills.*/**", "**/ads/**", "**/cart/**",
    "**/wp-login.php", "**/login", "**.exe", "**.zip",
)


class GlobAutomaton:
    """Matches many globs in one pass. ``*`` stands for any run without ``/``,
    ``**`` for any run; everything else stands for itself."""

    def __init__(self, globs: list[str]):
        cells, self.first, self.last, at = [], [], [], 0
        for glob in globs:
            self.first.append(at)
            cells.append((at, None, ""))
            for part in re.findall(r"\*\*?|[^*]+", glob):
                if part[0] == "*":
                    cells[-1] = (cells[-1][0], cells[-1][1], max(cells[-1][2], part, key=len))
                else:
                    for byte in part.encode():
                        at += 1
                        cells.append((at, byte, ""))
            self.last.append(at)
            at += 1
        self.words = (at + 63) // 64
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for bit, byte, star in cells:
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if byte is not None:
                self.step[byte, word] |= mask
            if star:
                self.stay[:, word] |= mask
                if star == "*":
                    self.stay[ord("/"), word] &= ~mask
        self.start = np.zeros(self.words, np.uint64)
        for bit in self.first:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)

    def match(self, urls: list[str]) -> np.ndarray:
        """A row per URL, a column per glob: whether it fits the whole URL."""
        data = [u.encode() for u in urls]
        lengths = np.array([len(d) for d in data])
        order = np.argsort(-lengths, kind="stable")
        flat = np.frombuffer(b"".join(data), np.uint8)
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        state = np.tile(self.start, (len(urls), 1))
        live = len(urls)
        for i in range(int(lengths[0]) if len(urls) else 0):
            while lengths[live - 1] <= i:
                live -= 1
            byte, now = flat[starts[:live] + i], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        fits = np.empty((len(urls), len(self.last)), bool)
        last = np.array(self.last)
        fits[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1)
        return fits


def judge_urls(
    pages: DataFrame, site_rules: tuple[SiteRule, ...] = SITE_RULES, blocked: tuple[str, ...] = BLOCKED
) -> DataFrame:
    """``page_id, host, path, rule, verdict, url`` for every row; no rows give none.

    ``rule`` is the deciding site rule as ``host/path``, or NULL. A NULL URL or
    one without ``://`` has an empty host and path, and is allowed. Repeated
    rows each give a row.
    """
    ranked = sorted(site_rules, key=lambda r: -len(r.host + r.path))
    globs = [f"*.{r.host}{r.path}**" for r in ranked] + list(blocked)
    names = [r.host + r.path for r in ranked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(globs)
        for whole in batches:
            for batch in slices(whole, 2):
                urls = [f".{h}{p}" for h, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
                fits = automaton.match(urls)
                own, other = fits[:, : len(ranked)], fits[:, len(ranked) :].any(1)
                rule = [int(row.argmax()) if row.any() else None for row in own] if ranked else [None] * len(urls)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([None if r is None else names[r] for r in rule], pa.string()),
                     pa.array([("block" if bad else "allow") if r is None else ranked[r].verdict for r, bad in zip(rule, other)])],
                    ["page_id", "url", "host", "path", "rule", "verdict"],
                )

    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    ascii_lower = F.translate(F.regexp_extract("rest", r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select("page_id", "url", F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id", "url", ascii_lower.alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path")
    )
    judged = parts.mapInArrow(run, parts.selectExpr("*", "cast(null as string) rule", "cast(null as string) verdict").schema)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url")
