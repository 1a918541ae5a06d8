"""Approximate nearest neighbours by largest inner product.

A k-means tree is fitted to a bounded sample, and every vector is put in its
nearest leaf. A query goes down the tree best-bin-first: a priority queue holds
the branches not taken yet, and the most promising is opened next. How many
leaves a query visits is calibrated on the sample: visits widen until the sample's
own queries find enough of their true neighbours. A query whose leaves hold too few
vectors for its list opens further ones.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.common import union_all
from fundlake.sources.store import materialize

#: Vectors that the tree is fitted to and calibrated on, at most, unless the caller says otherwise.
SAMPLE = 20_000

BRANCHES, LEAF_SAMPLE = 8, 100
CALIBRATION_QUERIES, TARGET_RECALL = 300, 0.97

#: Vectors and queries compared in one group, at most on average.
TILE = 4096


#: The columns of a search.
FOUND = "query_id long, rank int, vec_id long, score double"


class Node(NamedTuple):
    center: np.ndarray
    leaf: int | None
    children: list


def kmeans(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centers = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        own = (points @ centers.T - (centers**2).sum(1) / 2).argmax(1)
        centers = np.stack([points[own == i].mean(0) if (own == i).any() else centers[i] for i in range(k)])
    return centers, (points @ centers.T - (centers**2).sum(1) / 2).argmax(1)


class Tree:
    def __init__(self, sample: np.ndarray, seed: int = 11):
        self.leaves: list[np.ndarray] = []
        self.root = self.grow(sample, np.random.default_rng(seed))
        self.centers = np.stack(self.leaves)
        self.visits = self.calibrate(sample)

    def grow(self, points: np.ndarray, rng: np.random.Generator) -> Node:
        center = points.mean(0)
        if len(points) > LEAF_SAMPLE:
            _, own = kmeans(points, BRANCHES, rng)
            groups = [points[own == i] for i in range(BRANCHES) if (own == i).any()]
            if len(groups) > 1:
                return Node(center, None, [self.grow(g, rng) for g in groups])
        self.leaves.append(center)
        return Node(center, len(self.leaves) - 1, [])

    def assign(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.centers.T - (self.centers**2).sum(1) / 2).argmax(1)

    def visited(self, query: np.ndarray, visits: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """Leaves in the order in which a best-bin-first search opens them: ``visits``
        of them, and more until they hold ``least`` vectors by the counts ``held``."""
        queue, found, tie = [(0.0, 0, self.root)], [], 0
        while queue and (len(found) < visits or least > 0):
            _, _, node = heapq.heappop(queue)
            if node.leaf is not None:
                found.append(node.leaf)
                least -= 0 if held is None else held[node.leaf]
            for child in node.children:
                tie += 1
                heapq.heappush(queue, (-float(query @ child.center), tie, child))
        return found

    def calibrate(self, sample: np.ndarray, k: int = 20) -> int:
        """Leaves to visit so that sample queries find ``TARGET_RECALL`` of their
        neighbours. Neighbours in a larger table are nearer, so this is on the safe side."""
        own, queries = self.assign(sample), sample[:CALIBRATION_QUERIES]
        needed = []
        for i, query in enumerate(queries):
            scores = sample @ query
            scores[i] = -np.inf
            place = {leaf: n for n, leaf in enumerate(self.visited(query, len(self.leaves)), 1)}
            needed += [place[leaf] for leaf in own[np.argsort(-scores)[: min(k, len(sample) - 1)]]]
        return int(np.quantile(needed, TARGET_RECALL, method="higher")) if needed else 1


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct ``vec_id, embedding`` rows with a finite vector that isn't zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    return rows.dropDuplicates(["vec_id", "embedding"])


def stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_size: int = SAMPLE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` found
    for each row of ``queries``, without those of its own ``vec_id``.

    Both hold ``vec_id`` and ``embedding``. Ties go to the smaller ``vec_id``;
    scores are in double precision. NULL, zero and non-finite vectors take no
    part, and a query is compared with vectors of its own length. A list is shorter
    than ``k`` only if the table has fewer other such vectors; tables of at most one
    leaf are searched whole.

    At most ``sample_size`` vectors are gathered on the driver to fit the tree. It
    has a leaf for about every hundred of them, so raise it for very large tables
    of clustered vectors: each visit then compares fewer.
    """
    rows, asked = materialize(usable(vectors), "vectors"), materialize(usable(queries), "queries")
    length = F.size("embedding")
    lengths = [n for (n,) in asked.select(length).intersect(rows.select(length)).collect()]
    found = [search_alike(rows.where(length == n), asked.where(length == n), k, sample_size) for n in sorted(lengths)]
    return union_all(found) if found else vectors.sparkSession.createDataFrame([], FOUND)


def search_alike(rows: DataFrame, asked: DataFrame, k: int, sample_size: int) -> DataFrame:
    """:func:`search` among distinct usable vectors of one length."""
    sample = [r.embedding for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).collect()]
    tree = Tree(np.array(sample, np.float64))

    def to_leaf(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.assign(stack(batch["embedding"])))

    def to_leaves(batches):
        for batch in batches:
            yield batch.assign(leaves=[tree.visited(q, tree.visits, held, k + 1) for q in batch["embedding"]])

    # Equal vectors score alike, so only the k + 1 smallest ids of each can be among the nearest.
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy")
    columns = f"vec_id long, embedding {dict(rows.dtypes)['embedding']}"
    placed = materialize(distinct.mapInPandas(to_leaf, columns + ", leaf long"), "placed")
    held = np.zeros(len(tree.leaves), int)
    for leaf, n in placed.groupBy("leaf").count().collect():
        held[leaf] = n
    # Equal queries are searched once, under the smallest id.
    unique = asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding")
    sent = materialize(unique.mapInPandas(to_leaves, columns + ", leaves array<long>"), "sent").select(
        "vec_id", "embedding", F.explode("leaves").alias("leaf")
    )

    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / TILE).cast("int").alias("v")).join(
        sent.groupBy("leaf").agg(F.ceil(F.count("*") / TILE).cast("int").alias("q")), "leaf"
    )
    # At most one row for each leaf of the tree, so always small.
    sizes = F.broadcast(sizes)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one group of its side, met by every group of the other."""
        return side.join(sizes, "leaf").withColumn(own + "_tile", F.pmod(F.xxhash64("vec_id"), own)).withColumn(
            other + "_tile", F.explode(F.sequence(F.lit(0).cast("long"), (F.col(other) - 1).cast("long")))
        ).select("leaf", "v_tile", "q_tile", "vec_id", "embedding")

    def nearest(near: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(near) and len(asks):
            points, ids = stack(near["embedding"]), near["vec_id"].to_numpy()
            for ask, query in zip(asks["vec_id"], stack(asks["embedding"])):
                rough = points @ query
                take = min(k + 1, len(rough))
                # A product may round differently by place, so near-ties are scored alike again.
                least = np.partition(rough, -take)[-take]
                close = np.flatnonzero(rough >= least - 1e-9 * (1 + abs(least)))
                scores = (points[close] * query).sum(1)
                best = np.lexsort((ids[close], -scores))[: k + 1]
                found += zip([ask] * len(best), ids[close][best].tolist(), scores[best].tolist())
        return pd.DataFrame(found, columns=["asked", "vec_id", "score"]).astype({"asked": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["leaf", "v_tile", "q_tile"]
    found = dealt(placed, "v", "q").groupBy(*keys).cogroup(dealt(sent, "q", "v").groupBy(*keys)).applyInPandas(
        nearest, "asked long, vec_id long, score double"
    )
    best_first = [F.desc("score"), F.asc("vec_id")]
    top = Window.partitionBy("asked").orderBy(*best_first)
    lists = found.withColumn("n", F.row_number().over(top)).where(F.col("n") <= k + 1).groupBy("asked").agg(
        F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")).alias("near")
    )
    names = asked.select(F.col("vec_id").alias("query_id"), "embedding").join(
        unique.withColumnRenamed("vec_id", "asked"), "embedding"
    ).select("query_id", "asked")
    own = F.filter(F.array_sort("near"), lambda x: x["vec_id"] != F.col("query_id"))
    return names.join(lists, "asked").select("query_id", F.posexplode(F.slice(own, 1, k)).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "x.vec_id", (-F.col("x.minus")).alias("score")
    )
