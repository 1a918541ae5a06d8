"""Near-duplicate vectors by cosine, with short codes deciding which pairs to compute.

Each vector is turned by one random rotation and coded by the signs of its
coordinates. The code is itself a direction, and its cosine with the vector is stored
as a correction factor: the code's inner product with another vector, divided by the
factor, estimates the inner product of the two vectors without bias. The error
comes from the part of the code that is orthogonal to its vector, whose direction
is random, so it has a bound that fails as rarely as asked. Only pairs whose estimate comes
within its bound of the threshold are computed exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import join_narrow
from fundlake.llm.simhash import components
from fundlake.sources.store import materialize

#: Bytes of vectors compared with as many others in one group of a task.
BLOCK = 8 << 20

#: Chance that a pair's error exceeds its bound.
MISSED = 1e-12


@lru_cache(maxsize=4)
def rotation(dim: int) -> np.ndarray:
    """A random rotation of ``dim`` dimensions, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes of unit vectors (one bit a dimension) and their correction factors."""
    turned = vectors @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / math.sqrt(vectors.shape[1])


def least_products(factors: np.ndarray, dim: int, cosine: float) -> np.ndarray:
    """The least inner product of each code with a unit vector whose cosine with
    the coded vector is at least ``cosine``.

    The product is factor * cosine plus the orthogonal parts' product, which is at
    most ``sure`` times their lengths but for a chance of MISSED.
    """
    sure = min(1.0, math.sqrt(2 * math.log(2 / MISSED) / max(1, dim - 1)))
    across = np.sqrt(np.clip(1 - factors**2, 0, None) * (1 - cosine**2))
    return factors * cosine - sure * across - 1e-5  # Products are taken in single precision.


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, dim, vector, digest``: each row's unit vector as bytes, with a
    hash of these. All but the id are NULL where the row links with nothing."""

    def unit(v: np.ndarray | None) -> tuple:
        x = None if v is None else np.asarray(v, float)
        if x is None or not np.isfinite(x).all() or not x.any():
            return None, None, None
        x = x / np.abs(x).max()  # Squares of very large or small numbers would be lost.
        raw = (x / np.linalg.norm(x) + 0.0).tobytes()
        return len(x), raw, hashlib.blake2b(raw, digest_size=16).digest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = pd.DataFrame([unit(v) for v in batch["embedding"]], columns=["dim", "vector", "digest"], index=batch.index)
            yield pd.concat([batch["vec_id"], made.astype({"dim": "Int32"})], axis=1)

    known = F.when(F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>"))
    return vectors.select("vec_id", known.alias("embedding")).mapInPandas(
        run, "vec_id long, dim int, vector binary, digest binary"
    )


def coded(units: DataFrame) -> DataFrame:
    """``digest, node, copies, dim, vector, code, factor`` for every different
    unit vector: its smallest id, how many rows hold it, and its code."""
    different = units.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("dim").alias("dim"), F.first("vector").alias("vector")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                codes, factors = encode(np.frombuffer(b"".join(rows["vector"]), "<f8").reshape(-1, dim))
                yield rows.assign(code=[c.tobytes() for c in codes], factor=factors)

    return different.mapInPandas(
        run, "digest binary, node long, copies long, dim int, vector binary, code binary, factor double"
    )


class Groups:
    """Rows joined into groups, each named by its first row."""

    def __init__(self, n: int):
        self.first = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        pairs = np.unique(np.stack([self.first[a], self.first[b]], 1), axis=0)
        while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
            low, high = pairs.min(1), pairs.max(1)
            least = np.arange(len(self.first))
            np.minimum.at(least, high, low)
            self.first = least[self.first]
            pairs = np.unique(self.first[pairs], axis=0)


def compare(left: pd.DataFrame, right: pd.DataFrame | None, cosine: float) -> pd.DataFrame:
    """Links between two blocks (within one, if ``right`` is None): per linked
    vector, how many rows it links to and a vector of its group here."""
    rows = left if right is None else pd.concat([left, right], ignore_index=True)
    dim, split = int(rows["dim"].iloc[0]), 0 if right is None else len(left)
    x = np.frombuffer(b"".join(rows["vector"]), "<f8").reshape(-1, dim)
    bits = np.unpackbits(np.frombuffer(b"".join(left["code"]), np.uint8).reshape(len(left), -1), axis=1, count=dim)
    codes = (bits.astype(np.float32) * 2 - 1) / np.float32(math.sqrt(dim))
    least = least_products(left["factor"].to_numpy(), dim, cosine).astype(np.float32)[:, None]
    copies, links, groups = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), Groups(len(rows))
    for at in range(split, len(rows), 256):
        others = x[at:at + 256]
        before = slice(0, at + 256 if right is None else split)  # Within a block, each pair once.
        near = codes[before] @ (others @ rotation(dim)).T.astype(np.float32) >= least[before]
        some = np.flatnonzero(near.any(1))
        a, b = np.nonzero(near[some] & (x[some] @ others.T >= cosine))
        a, b = some[a], b + at
        if right is None:
            a, b = a[a < b], b[a < b]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        groups.join(a, b)
    found = np.flatnonzero(links)
    node = rows["node"].to_numpy()
    return pd.DataFrame({"node": node[found], "other": node[groups.first[found]], "links": links[found]})


def block_links(nodes: DataFrame, cosine: float) -> DataFrame:
    """``node, other, links`` from all pairs of blocks of equally long vectors.

    Every pair of different vectors is looked at once, in whichever task has its
    two blocks. No pairs are emitted: a block's links are counted per vector, and
    its groups are given by one link a vector.
    """
    rows = F.greatest(F.lit(64), F.floor(F.lit(BLOCK / 8) / F.col("dim")))
    sizes = nodes.groupBy("dim").agg(F.count("*").alias("n")).select("dim", F.ceil(F.col("n") / rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("own", other).alias("i"), F.greatest("own", other).alias("j")
    ))
    dealt = nodes.join(F.broadcast(sizes), "dim").withColumn("own", own).withColumn("pair", F.explode(pairs))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        i, j = block["i"].iloc[0], block["j"].iloc[0]
        left, right = block[block["own"] == i].reset_index(drop=True), block[block["own"] == j]
        if i != j and (left.empty or right.empty):
            return pd.DataFrame({"node": [], "other": [], "links": []}, dtype="int64")
        return compare(left, None if i == j else right, cosine)

    return dealt.select("*", "pair.i", "pair.j").drop("pair").groupBy("dim", "i", "j").applyInPandas(
        run, "node long, other long, links long"
    )


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row: other vectors whose
    cosine is at least ``cosine``, the smallest id reachable over such links, and
    whether that is the vector itself.

    Vectors that are NULL, zero or hold a NULL or non-finite component link with
    nothing, nor do rows without an id or vectors of different lengths. Equal
    vectors are compared once; each row that holds one counts as a vector.
    All others are compared in pairs of blocks, since a group of near copies may
    hold any share of the rows and its links must be counted anyway: the work grows
    with the square of the different vectors. No rows give no rows.
    """
    units = materialize(unit_vectors(vectors), "unit_vectors")
    nodes = materialize(coded(units), "vector_codes")
    found = materialize(block_links(nodes.drop("digest"), cosine), "vector_links")
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.select("digest", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    named = materialize(linked.select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id")
    ), "vector_groups")
    component = F.coalesce("component_id", "vec_id")
    return join_narrow(units.select("vec_id", "digest"), named, "digest").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
