"""Packing documents into training sequences along a space-filling curve.

Each document becomes a vector of hashed byte windows, projected to three
dimensions. Its place on the Hilbert curve through that space is its sort key, so
documents with similar text lie side by side and share sequences. Stretches
of the curve are packed independently: the ids of neighbouring
documents run on, and are cut at every full sequence. Only the last sequence of a
partition isn't full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.common import slices
from fundlake.llm.encoding import BYTE_TOKENIZER, word_encoder
from fundlake.sources.store import materialize

BUCKETS, DIMENSIONS, BITS = 1024, 3, 16

#: High bits of a key that name a cell of the curve.
CELL_BITS = 15

#: Low bits of a sequence's id that count sequences within a partition.
SEQUENCE_BITS = 40


def hashed_vector(text: str) -> np.ndarray:
    """Unit vector of square-rooted counts of the text's hashed 4-byte windows."""
    data, counts = np.frombuffer(text.encode(), np.uint8), np.zeros(BUCKETS)
    for at in range(0, max(1, len(data) - 3), 1 << 20):
        part = data[at : at + (1 << 20) + 3]
        if len(part) >= 4:
            windows = np.ndarray(len(part) - 3, "<u4", part, strides=(1,))
            counts += np.bincount((windows * np.uint32(2654435761)) >> 22, minlength=BUCKETS)
    root = np.sqrt(counts)
    return root / max(np.linalg.norm(root), 1.0)


def projection() -> np.ndarray:
    """Fixed random directions, the same in every task."""
    return np.random.default_rng(7).normal(size=(BUCKETS, DIMENSIONS))


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of whole-number points (one a row), by
    undoing the curve's rotations from the coarsest bit to the finest."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((x[i] >> level) & 1)
    return keys


def curve_keys(texts: list[str]) -> np.ndarray:
    # One text at a time, so that a batch of short texts doesn't become a large matrix.
    directions = projection()
    places = np.stack([hashed_vector(t) @ directions for t in texts])
    top = (1 << BITS) - 1
    return hilbert_keys(np.clip((places + 4) / 8 * top, 0, top).astype(np.int64))


def along_curve(docs: DataFrame) -> DataFrame:
    """``doc_id, text``, partitioned and sorted by position on the curve. Equal
    texts sort by ``doc_id``.

    Partitions get equal shares of the text rather than of the documents. The
    curve is cut into cells, whose text is counted first; a cell with more text than a
    partition's share, such as many copies of one document, is dealt to several.
    """

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                keys = curve_keys([t or "" for t in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["doc_id", "text", "row", "key"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    keyed = rows.mapInArrow(add_keys, "doc_id long, text string, row long, key long")
    keyed = keyed.withColumn("cell", F.shiftright("key", DIMENSIONS * BITS - CELL_BITS).cast("int"))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    sizes = keyed.groupBy("cell").agg(F.sum(size).alias("size"))
    before = F.sum("size").over(Window.orderBy("cell")) - F.col("size")
    cells = materialize(sizes.withColumn("before", before).withColumn("total", F.sum("size").over(Window.partitionBy())), "curve_cells")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.col("before") + F.col("size") * (F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20))
    return (
        keyed.join(F.broadcast(cells), "cell")  # 2 ** CELL_BITS rows at most
        .repartitionById(parts, F.least(F.floor(place * parts / F.col("total")), F.lit(parts - 1)).cast("int"))
        .sortWithinPartitions("key", "doc_id")
        .select("doc_id", "text")
    )


def pack(
    docs: DataFrame, size: int = 1024, tokenizer: str = BYTE_TOKENIZER, end_id: int = 0, spaced: bool = True
) -> DataFrame:
    """Pack every row into sequences of at most ``size`` ids.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (in the sequence). ``end_id`` closes each
    document. A NULL or empty text is that one id; repeated rows are packed each, and
    no rows give none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at = word_encoder(tokenizer, spaced), 0
        base, end = TaskContext.get().partitionId() << SEQUENCE_BITS, np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for batch in slices(whole, 1, 2 << 20):
                made = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
                pieces = []
                for doc, ids in zip(batch.column(0).to_pylist(), made):
                    ids += end
                    total, start = len(ids) // 4, 0
                    while start < total:
                        offset = at % size
                        n = min(size - offset, total - start)
                        pieces.append((doc, start, n, ids[4 * start : 4 * (start + n)], total, base + at // size, offset))
                        start, at = start + n, at + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*pieces), KINDS)], PIECE.names
                )

    return along_curve(docs).mapInArrow(cut, PIECE_SCHEMA)


PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
KINDS = PIECE.types
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def piece_digest(docs: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pack(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
