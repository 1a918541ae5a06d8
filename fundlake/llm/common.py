"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: A join side is broadcast only when its counted rows are at most this many.
#: Such sides here are narrow (under 100 bytes a row), so about 20 MB.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def join_narrow(left: DataFrame, narrow: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Join with a stored narrow table: broadcast when its row count shows it
    is small, so that ``left`` isn't shuffled; an ordinary join beyond that."""
    if narrow.count() <= BROADCAST_ROWS:
        narrow = F.broadcast(narrow)
    return left.join(narrow, on, how)


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of the given
    text column (or one longer row), which bounds a Python worker's memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if held and held + n > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def add_struct(
    df: DataFrame, text: str, name: str, fields: StructType, rows: Callable[[list[str]], Iterable[dict]],
    keep_text: bool = True,
) -> DataFrame:
    """``df`` with one more struct column that ``rows`` computes from whole
    texts (NULL as empty), batch by batch; other columns pass through as they
    are. Without ``keep_text`` the text column is left out."""
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(fields)
    at = df.columns.index(text)
    kept = [i for i in range(len(df.columns)) if keep_text or i != at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slices(whole, at):
                texts = [t or "" for t in part.column(at).to_pylist()]
                made = pa.array(list(rows(texts)), type=kind)
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, kept), made], [*(part.schema.names[i] for i in kept), name]
                )

    return df.mapInArrow(run, StructType([*(df.schema[i] for i in kept), StructField(name, fields)]))
