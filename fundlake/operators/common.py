"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a cell table that one task sorts or aggregates: some 300 MB of memory.
ROWS_A_TASK = 250_000
# Up to so many partitions (spark.shuffle.sort.bypassMergeThreshold), tasks write
# shuffled rows straight to disk; beyond, they hold them in memory to sort them.
UNSORTED_PARTITIONS = 200


def partitions_for(df: DataFrame) -> int:
    """How many partitions a shuffle of ``df`` needs, so that a task holds no more
    of a large table than of a small one. Cells compress so well that neither
    their files nor their shuffled bytes tell this; their number does."""
    tasks = -(-df.count() // ROWS_A_TASK)
    if tasks > UNSORTED_PARTITIONS:
        # A task may hold four times the rows before the writers have to sort.
        tasks = max(UNSORTED_PARTITIONS, -(-tasks // 4))
    return tasks if tasks <= 1 else max(tasks, df.sparkSession.sparkContext.defaultParallelism)


def unsorted_partitions_for(df: DataFrame) -> int:
    """As :func:`partitions_for`, but never so many that tasks sort what they write.

    For steps that need little memory a row: a task that reads a large, well
    compressed file would hold far more rows to write them than one that groups them.
    """
    return min(partitions_for(df), UNSORTED_PARTITIONS)


def deal(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, a large table into more partitions (see
    :func:`partitions_for`) and one that a single task could hold as Spark likes."""
    partitions = partitions_for(df) if partitions is None else partitions
    return df.repartition(partitions, *keys) if partitions > 1 else df.repartition(*keys)


def newest_per(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "_rank"
) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (give descending
    columns). ``row_number() == 1`` is planned as a window group limit, which
    trims each partition to one row per key before the shuffle, so a hot key
    never ships all its rows to one task."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def table_max(df: DataFrame, col: str) -> Column:
    """The table-wide maximum of ``col`` as an uncorrelated scalar subquery;
    Spark runs it once, not per row."""
    return df.agg(F.max(col)).scalar()


def desc_nulls_last(*cols: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in cols]


def with_dataset(df: DataFrame, dataset: str) -> DataFrame:
    return df.select(F.lit(dataset).alias("dataset"), *df.columns)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
