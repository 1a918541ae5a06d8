"""Fetched statements as they are archived: zip files of JSON documents.

A document is one fetch, with its periods in the order in which they were listed::

    {"fetch_id": 7, "run_id": 1, "symbol": "AB", "statement": "cashflow",
     "fetched_at": "2024-01-02T06:00:00", "landed_at": "2024-01-02T06:01:00",
     "periods": [{"period": "2023-12-31", "items": {"Free Cash Flow": 1.5}}]}
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.contracts import LANDING_SCHEMAS

FETCH = (
    "fetch_id bigint, run_id bigint, symbol string, statement string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
    "periods array<struct<period: timestamp_ntz, items: map<string, double>>>"
)

#: Documents handed on together.
TOGETHER = 200


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``archive, member, fetch`` for every document in the zip files under
    ``path``, any store that Spark reads. Archives are unpacked in parallel, each by
    one task, a few documents at a time. ``fetch`` is NULL where a document isn't valid."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    members = [m for m in z.namelist() if not m.endswith("/")]
                    for at in range(0, len(members), TOGETHER):
                        part = members[at : at + TOGETHER]
                        texts = [z.read(m).decode("utf-8", "replace") for m in part]
                        yield pd.DataFrame({"archive": archive, "member": part, "text": texts})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(path)
    documents = files.select("path", "content").mapInPandas(unpack, "archive string, member string, text string")
    fetch = F.from_json("text", FETCH)
    return documents.select("archive", "member", F.when(fetch.fetch_id.isNotNull() & fetch.symbol.isNotNull(), fetch).alias("fetch"))


def archived_cells(archives: DataFrame) -> DataFrame:
    """The documents of :func:`read_archives` as landed statement cells, ready for
    every load. A fetch that returned nothing gives one row without an item."""
    items = F.flatten(F.transform("fetch.periods", lambda p, pos: F.transform(
        F.map_entries(p["items"]), lambda e: F.struct(
            pos.cast("int").alias("pos"), p["period"].alias("period"), e["key"].alias("item"), e["value"].alias("value"),
        )
    )))
    cells = archives.where(F.col("fetch").isNotNull()).select("fetch.*", F.explode_outer(items).alias("cell"))
    return cells.select("*", "cell.*").select(*LANDING_SCHEMAS["statement_cells"].names)


def archive_quarantine(archives: DataFrame) -> DataFrame:
    """Documents that aren't valid: ``archive, member``."""
    return archives.where(F.col("fetch").isNull()).select("archive", "member")
