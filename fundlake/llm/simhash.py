"""Near-duplicate texts by SimHash fingerprints.

Two fingerprints link when they differ in at most ``max_bits`` bits. To find the
links without comparing all pairs, a fingerprint is embedded as bit counts of its
segments: the Manhattan distance between two such points never exceeds the number
of differing bits. Some blocks are cut into one-bit segments, whose counts are the
bits themselves, and the rest is one wide segment. With more blocks than
differing bits, a linked pair agrees fully in some choice of blocks, so it meets
in that choice's grid cell; there only points whose wide counts lie within
``max_bits`` of each other are compared, and the exact distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import free_name, join_narrow, slices
from fundlake.sources.store import materialize

#: Segments beyond ``max_bits``: each choice of this many is a grid.
EXTRA_BLOCKS = 2

#: Fingerprints compared in one group; fuller grid cells are split into tiles.
TILE = 4096


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    n = max(1, len(words) - shingle + 1)
    ends = ends.tolist()[-n:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = slice(at, min(n, at + (1 << 16)))
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[part], ends[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, out: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the fingerprint of each row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, len(keep)):
                made = [fingerprint(t or "", shingle) for t in batch.column(len(keep)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(made, pa.int64())], [*keep, out])

    columns = docs.select(*keep, F.col("text"))
    return columns.mapInArrow(run, columns.select(*keep, F.lit(0).cast("long").alias(out)).schema)


def segments(max_bits: int) -> list[int]:
    """The bits of each segment, as masks: more segments than a link has differing bits."""
    count = max_bits + EXTRA_BLOCKS
    edges = [round(i * 64 / count) for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def grid_cells(points: DataFrame, max_bits: int) -> DataFrame:
    """``grid, cell, fp``: each fingerprint once in every grid. A grid is a choice
    of segments, its cells the bits of these."""
    masks = [sum(chosen) for chosen in combinations(segments(max_bits), EXTRA_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    grids = F.array(*[F.struct(F.lit(i).alias("grid"), F.lit(m).alias("mask")) for i, m in enumerate(signed)])
    return points.select("fp", F.explode(grids).alias("g")).select(
        "g.grid", F.col("fp").bitwiseAND(F.col("g.mask")).alias("cell"), "fp"
    )


def link_cell(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints of one cell,
    as (member, smallest member) pairs."""
    masks = np.array(segments(max_bits), np.uint64)
    counts = np.bitwise_count(fps.view(np.uint64)[:, None] & masks).astype(np.int8)
    total = counts.sum(1, dtype=np.int16)
    order = np.lexsort((fps, total))
    fps, counts, total = fps[order], counts[order], total[order]
    bits, open_, links = fps.view(np.uint64), np.ones(len(fps), bool), []
    for first in range(len(fps)):
        if not open_[first]:
            continue
        open_[first], members, todo = False, [first], [first]
        while todo:
            i = todo.pop()
            # Points whose totals are further apart are so in Manhattan distance too.
            a, b = np.searchsorted(total, [total[i] - max_bits, total[i] + max_bits + 1])
            near = a + np.flatnonzero(open_[a:b])
            near = near[np.abs(counts[near] - counts[i]).sum(1) <= max_bits]
            near = near[np.bitwise_count(bits[near] ^ bits[i]) <= max_bits]
            open_[near] = False
            members += near.tolist()
            todo += near.tolist()
        if len(members) > 1:
            found = fps[members]
            links += [(int(x), int(found.min())) for x in found if x != found.min()]
    return links


def links(points: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that connect all fingerprints (column ``fp``, distinct)
    which are linked directly or through others.

    Cells of one fingerprint are dropped by a count. A cell with more than
    ``TILE`` is dealt into groups, and every pair of groups is compared in a
    task of its own, so no task holds a whole crowded cell.
    """
    cells = grid_cells(points, max_bits)
    sizes = cells.groupBy("grid", "cell").agg(F.count("*").alias("n")).where("n > 1")
    groups = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fp"), groups).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), groups - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
    )
    dealt = cells.join(sizes, ["grid", "cell"]).select("grid", "cell", "fp", F.explode(tiles).alias("t"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            keys = rows[["grid", "cell", "i", "j"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            last = cuts[-1] if len(cuts) else 0
            rest = rows.iloc[last:]
            yield tile_links(rows.iloc[:last], cuts[:-1])
        if rest is not None:
            yield tile_links(rest, np.array([], int))

    def tile_links(rows: pd.DataFrame, cuts: np.ndarray) -> pd.DataFrame:
        found = []
        if len(rows):
            for fps in np.split(rows["fp"].to_numpy(), cuts):
                if len(fps) > 1:
                    found += link_cell(fps, max_bits)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    keys = ["grid", "cell", "i", "j"]
    sorted_tiles = dealt.select("grid", "cell", "t.i", "t.j", "fp").repartition(*keys).sortWithinPartitions(*keys)
    return sorted_tiles.mapInPandas(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from each node of the
    undirected edges ``a, b``.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    its smallest neighbour, until nothing changes. Rounds are written tables.
    Minima are aggregated before a shuffle, so a node with very many neighbours
    doesn't gather them in one task.
    """

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        near = pairs.select("a", "b").union(pairs.select(F.col("b"), F.col("a"))) if larger else pairs.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = near.join(least, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        ).where("a != b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before, now = None, state(pairs)
    while now != before:
        pairs = materialize(hang(hang(pairs, True), False), "links")
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())


def fingerprint_groups(points: DataFrame, max_bits: int) -> DataFrame:
    """``fp, root`` for every distinct fingerprint that has a link to another."""
    return components(links(points, max_bits)).select(F.col("node").alias("fp"), "root")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Texts are lower-cased (A-Z only) and split at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words, or NULL, has
    fingerprint zero and links like any other. ``component_id`` is the smallest
    ``doc_id`` that can be reached over links; NULL ids never name a component
    unless all its ids are NULL. Repeated rows each give a row.
    """
    prints = materialize(with_fingerprints(docs, shingle, "fp", ["doc_id"]), "fingerprints")
    points = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "points")
    roots = points.join(fingerprint_groups(points, max_bits), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(roots.join(names, "root").select("fp", "component_id"), "components")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near-duplicates, with the columns of ``docs``:
    the one with the smallest ``doc_id`` (NULL last), and of repeated ids the
    one read first."""
    row = free_name(docs, "row")
    # Stored, as row numbers could change if an executor's loss led to a new scan.
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    prints = with_fingerprints(numbered, shingle, free_name(numbered, "fp"), ["doc_id", row]).toDF("doc_id", "row", "fp")
    prints = materialize(prints, "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    points = materialize(prints.groupBy("fp").agg(first.alias("first")), "points")
    roots = points.join(fingerprint_groups(points, max_bits), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    kept = roots.groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    extra = materialize(prints.join(kept, "row", "left_anti").select(F.col("row").alias(row)), "extra_copies")
    return join_narrow(numbered, extra, row, "left_anti").select(*docs.columns)
