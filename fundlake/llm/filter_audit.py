"""How do filters over documents interact, and what is each one worth?

Every document fails some set of the filters, so whatever order they run in, what
they remove follows from how many documents fail each set. Those counts define a
removal game: a coalition of filters is worth the documents that it removes. Its
potential (Hart and Mas-Colell) gives each filter's Shapley value as the grand
potential minus the potential without that filter, and the difference of two
coalitions is what one more filter removes.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterable
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.contracts import schema_of
from fundlake.llm.common import add_struct
from fundlake.sources.store import materialize

#: The filters, each by the condition under which a document fails it.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80 different words in 100",
    "C": "more than 10 capital letters A-Z in 100 characters",
    "D": "holds one of #$%&*|",
    "E": "has the same text as a document with a smaller id",
}
#: The columns of an audit.
AUDIT = schema_of(
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)

REPEATED = 1 << list(FILTERS).index("E")
CAPITALS, SYMBOLS = string.ascii_uppercase.encode(), b"#$%&*|"


def failed_filters(text: str) -> int:
    """Filters A to D that a text fails, as bits from the lowest."""
    raw = text.encode()
    words = raw.split()
    failed = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 10 * len(text),
        len(raw.translate(None, SYMBOLS)) < len(raw),
    )
    return sum(f << i for i, f in enumerate(failed))


def document_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` for every row: its language ('' if NULL) and the
    filters that it fails, as bits.

    A NULL text is an empty one. A NULL id counts as greater than all others. Rows
    that repeat the smallest id of a text all pass as its first document.
    """

    def rows(texts: list[str]) -> Iterable[dict]:
        for text in texts:
            yield {"failed": failed_filters(text), "digest": hashlib.sha256(text.encode()).digest()}

    fields = StructType.fromDDL("failed int, digest binary")
    narrow = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    judged = materialize(
        add_struct(narrow, "text", "found", fields, rows, keep_text=False).select("doc_id", "part", "found.*"), "judged"
    )
    # One row a text goes into the join, and meets only rows with its id: copies don't meet in one task.
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id"))["doc_id"]
    first = judged.groupBy(F.col("digest").alias("text")).agg(smallest.alias("id"))
    joined = judged.join(first, (F.col("digest") == F.col("text")) & F.col("doc_id").eqNullSafe(F.col("id")), "left")
    again = F.when(F.col("text").isNull(), REPEATED).otherwise(0)
    return joined.select("doc_id", "part", F.col("failed").bitwiseOR(again).alias("failed"))


def potentials(worth: list[int]) -> list[int]:
    """The potential of each coalition (a set of bits), times 60 to stay whole.

    A coalition's potential exceeds the mean of those with one filter less by its
    worth, shared among its members.
    """
    found = [0] * len(worth)
    for coalition in range(1, len(worth)):
        members = [1 << i for i in range(len(FILTERS)) if coalition >> i & 1]
        found[coalition] = (60 * worth[coalition] + sum(found[coalition ^ m] for m in members)) // len(members)
    return found


def orders(counts: pd.DataFrame) -> pd.DataFrame:
    """One row per order of the filters and step in it, from one part's documents
    per set of failed filters."""
    size, everything = 1 << len(FILTERS), (1 << len(FILTERS)) - 1
    worth = {}
    for name in ("documents", "good", "toxic"):
        by_set = np.zeros(size, np.int64)
        np.add.at(by_set, counts["failed"].to_numpy(), counts[name].to_numpy())
        worth[name] = [int(sum(by_set[s] for s in range(size) if s & coalition)) for coalition in range(size)]
    total, removed, potential = int(counts["documents"].sum()), worth["documents"], potentials(worth["documents"])
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << list(FILTERS).index(name)
            now = before | bit
            here = removed[now] - removed[before]
            rows.append((
                counts["part"].iloc[0], "".join(order), step, total - removed[now], here, removed[bit] - here,
                removed[everything] - removed[everything ^ bit],
                worth["good"][now] - worth["good"][before], worth["toxic"][now] - worth["toxic"][before],
                2 * (potential[everything] - potential[everything ^ bit]),  # 120 orders, potentials times 60
            ))
            before = now
    return pd.DataFrame(rows, columns=AUDIT.names)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, by language.

    ``kept`` after the step, ``removed`` in it, ``redundant`` (failed the filter
    but removed before), ``unique_fails`` (failed only this one), good and toxic
    documents lost in it, and ``shapley``: documents that the filter removes,
    added up over all orders. A part has a row for each order and step, zeros
    included; no documents give no rows. Unlabelled documents are neither good nor toxic; of
    repeated labels, any that says so counts.
    """
    known = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("long").alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("long").alias("toxic"),
    )
    counts = document_failures(docs).join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )
    return counts.groupBy("part").applyInPandas(orders, AUDIT)
