"""Quality rules with verdicts on hosts.

Every document is measured on its whole text. Some rules reject it outright.
Milder faults only count against its host (``source``): for each of them, a host's
share of faulty documents is shrunk towards the other hosts' by a beta prior fitted
to all of them, so that a few documents can't condemn a small host. Where a host's
rate of a fault is unusual for hosts, its documents with that fault are rejected
too; documents without any fault are kept everywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fundlake.llm.common import add_struct, free_name, join_narrow
from fundlake.sources.store import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

#: A host's rate of a fault is unusual beyond this many standard deviations of all hosts' rates.
DEVIATIONS = 3.0

#: The prior counts as this many documents at least, however much hosts differ.
LEAST_PRIOR = 5.0

_WORD = re.compile("[^\x20\x09-\x0d]")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs twice or more."""
    if len(words) < 4:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(index) + ids[1:], return_inverse=True)
    _, window, times = np.unique(pairs[:-1] * len(index) + ids[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def measure(texts: list[str]) -> Iterator[dict]:
    """The counts of whole texts. Only the six ASCII spaces separate words."""
    for text in texts:
        words = text.encode().split()
        lines = [line for line in text.split("\n") if _WORD.search(line)]
        yield {
            "n_words": len(words),
            "word_chars": len(text) - sum(map(text.count, SPACES)),
            "n_symbols": sum(map(text.count, SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated_words(words),
            "n_lines": len(lines),
        }


def rejected_outright(c: Column) -> Column:
    return (c.n_words < 50) | (100 * c.n_repeat_words > 50 * c.n_words)


def mild_faults(c: Column) -> dict[str, Column]:
    """Symbols beyond a tenth of the words, a third of the lines repeated, a
    fifth of the words repeated, and words unusually short or long on average."""
    return {
        "symbols": 10 * c.n_symbols > c.n_words,
        "repeated_lines": 3 * c.n_dup_lines > c.n_lines,
        "repeated_words": 5 * c.n_repeat_words > c.n_words,
        "short_words": c.word_chars < 3 * c.n_words,
        "long_words": c.word_chars > 12 * c.n_words,
    }


def host_verdicts(counts: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """``host, rates, condemned`` from ``host, n`` (documents) and ``faults``, the
    number that fail each rule: each rule's shrunk rate, and whether it is unusual.

    For every rule, a beta prior is fitted to the hosts' own rates by the method of
    moments. A rate is unusual if it lies more than ``deviations`` standard deviations
    of the prior above its mean. Where rates don't differ more than chance, every host
    has the common one, and none is condemned.
    """
    rules = counts.select("host", "n", F.posexplode("faults").alias("rule", "f"))
    rate, n = F.col("f") / F.col("n"), F.col("n")
    fitted = rules.groupBy("rule").agg(
        F.count("*").alias("k"), F.sum("n").alias("all"), (F.sum("f") / F.sum("n")).alias("mean"),
        F.sum(n * rate * rate).alias("squares"), (F.sum(n * n) / F.sum("n")).alias("uneven"),
    )
    mean = F.col("mean")
    noise = mean * (1 - mean)
    # Weighted variance between hosts, without what chance within hosts explains.
    spread = F.col("squares") - F.col("all") * mean * mean - (F.col("k") - 1) * noise
    between = spread / F.greatest(F.col("all") - F.col("uneven"), F.lit(1.0))
    strength = F.when(between > 0, F.greatest(noise / between - 1, F.lit(LEAST_PRIOR)))
    fitted = fitted.select("rule", "mean", strength.alias("strength"), F.sqrt(noise / (strength + 1)).alias("deviation"))
    shrunk = F.coalesce((F.col("f") + mean * F.col("strength")) / (n + F.col("strength")), mean)
    unusual = F.coalesce(shrunk > mean + deviations * F.col("deviation"), F.lit(False))
    verdicts = rules.join(F.broadcast(fitted), "rule")  # one row a rule
    one = F.struct("rule", shrunk.alias("rate"), unusual.alias("condemned"))
    return verdicts.groupBy("host").agg(F.array_sort(F.collect_list(one)).alias("v")).select(
        "host", F.col("v.rate").alias("rates"), F.col("v.condemned").alias("condemned")
    )


def judge(docs: DataFrame, text: str = "text", host: str = "source", out: str = "quality", keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``out``: the counts, ``base_failed``, ``kept``,
    ``n_lines`` and ``host_rates``, the host's shrunk rate of each mild fault.

    A NULL or empty text has no words and is rejected. Documents with a NULL
    host share one host. Repeated rows count and are judged each; no rows give
    none. ``out`` must be a free column name; all other columns pass through, the
    text only with ``keep_text``.
    """
    fields = StructType([StructField(c, LongType(), False) for c in COUNTS])
    measured = materialize(add_struct(docs, text, out, fields, measure, keep_text), "measured")
    c, key, found = F.col(out), free_name(measured, "host"), free_name(measured, "verdict")
    name = F.coalesce(F.col(host), F.lit(""))
    faults = list(mild_faults(c).values())
    counts = measured.groupBy(name.alias("host")).agg(F.count("*").alias("n"), F.array(*map(F.count_if, faults)).alias("faults"))
    verdicts = materialize(
        host_verdicts(materialize(counts, "hosts")).select(F.col("host").alias(key), F.struct("rates", "condemned").alias(found)),
        "host_verdicts",
    )
    joined = join_narrow(measured.withColumn(key, name), verdicts, key)
    failed = rejected_outright(c)
    unusual = reduce(or_, [fault & F.col(found).condemned[i] for i, fault in enumerate(faults)])
    judged = F.struct(
        *[c[n].alias(n) for n in COUNTS if n != "n_lines"], failed.alias("base_failed"), (~failed & ~unusual).alias("kept"),
        c.n_lines.alias("n_lines"), F.col(found).rates.alias("host_rates"),
    )
    return joined.withColumn(out, judged).select(*measured.columns)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row of counts and verdicts for each document."""
    return judge(docs.select("doc_id", "source", "text"), keep_text=False).select("doc_id", "quality.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    name = free_name(docs, "quality")
    return judge(docs, out=name).where(F.col(name).kept).select(*docs.columns)
