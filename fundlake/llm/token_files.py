"""Tokenized documents as Parquet files that can be read selectively.

Each row holds one document's ids as a list column. Files are in ascending
``doc_id`` order with small pages and page indexes, so a reader that filters by
``doc_id`` touches a few pages, and one that needs only the counts reads no ids.
Ids repeat, so they are dictionary-encoded; the rising positions are delta-encoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.common import slices
from fundlake.llm.encoding import WORD_TOKENIZER, word_encoder
from fundlake.sources.store import scratch_dir

#: How Spark's Parquet writer lays out the files.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",  # leaves delta encoding for whole numbers
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "snappy",  # the encodings have packed the ids already
}

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str = WORD_TOKENIZER, end_id: int = 1, spaced: bool = False
) -> None:
    """Encode ``text`` of every row, append ``end_id``, and write to ``path``.

    A NULL text counts as empty. Rows are range-partitioned by ``doc_id``;
    repeated ids (NULL first) keep the order in which they are read and may lie
    in several partitions. ``part_start`` counts the ids before a row in its
    partition. Other columns of ``docs`` aren't read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(tokenizer, spaced), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<i4").tobytes()
        for whole in batches:
            for batch in slices(whole, 1):
                made = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
                counts = np.array([len(ids) // 4 + 1 for ids in made])
                ends = np.cumsum(counts)
                flat = np.frombuffer(end.join([*made, b""]), "<i4")
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(counts), part), pa.int32()),
                     pa.array(start + ends - counts), pa.array(counts), lists],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
        .repartitionByRange("doc_id", "row")
        .sortWithinPartitions("doc_id", "row")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of files that :func:`write_tokens` wrote;
    ``start`` counts the ids of all rows before. Only the columns and pages that
    a query uses are read."""
    tokens = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each partition written, so these totals are few.
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return tokens.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``: the checksum of their little-endian
    unsigned 32-bit form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            flat, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b].astype("<u4")) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_digest(docs: DataFrame, tokenizer: str = WORD_TOKENIZER) -> DataFrame:
    """Write the token files of ``docs``, read them back, and return each
    document's position, count and checksum. No rows give no rows."""
    path = scratch_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer)
    return with_checksum(read_tokens(docs.sparkSession, path))
