"""Readers for landed inputs and stored tables, always with fixed schemas.

A fixed schema keeps a scan from inferring types file by file, lets Spark
prune columns and push filters into Parquet, and turns a drifted file into a
read error instead of a silently different table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundlake.contracts import LANDING_SCHEMAS, STORED_SCHEMAS
from fundlake.sources.paths import exists, names


def version_path(root: str, name: str, version: str) -> str:
    """Where the versions of a rewritten table lie: each in a folder of its own.

    The folder ``switched`` holds an empty file named after each version that
    is complete. The last name is the table, so readers see either the rows from
    before a rewrite or those after it, wherever the rewrite stops.
    """
    return os.path.join(root, f"{name}-versions", version)


def table_path(root: str, name: str, fmt: str = "parquet", spark: SparkSession | None = None) -> str:
    """Location of table ``name`` under ``root``: ``name.<fmt>`` when that
    file or folder exists, else a folder called ``name``. With ``spark`` the
    check goes through Hadoop's file system, so any URI works, and a table that
    was rewritten is found at its newest version (see :func:`version_path`)."""
    candidate = os.path.join(root, f"{name}.{fmt}")
    if spark is not None:
        switched = names(spark, version_path(root, name, "switched"))
        if switched:
            return version_path(root, name, switched[-1])
        found = exists(spark, candidate)
    else:
        found = "://" in root or os.path.exists(candidate)
    return candidate if found else os.path.join(root, name)


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options: str
) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        # Scraped tickers can hold newlines, so records may span lines.
        reader = reader.option("header", "true").option("multiLine", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_landing(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One of constituents, statement_cells, profile_payloads, load_runs."""
    return read_with_schema(spark, table_path(root, name, fmt, spark), LANDING_SCHEMAS[name], fmt)


def read_stored(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One of the four stored tables, with its contract schema."""
    return read_with_schema(spark, table_path(root, name, fmt, spark), STORED_SCHEMAS[name], fmt)


def read_constituents(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_landing(spark, root, "constituents", fmt)


def read_cells(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_landing(spark, root, "statement_cells", fmt)


def read_profiles(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_landing(spark, root, "profile_payloads", fmt)


def read_load_runs(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_landing(spark, root, "load_runs", fmt)


def read_jdbc_query(spark: SparkSession, url: str, sql: str, **options: str) -> DataFrame:
    """Run ``sql`` inside the database and return its result, so grouping
    (such as the per-ticker marks) happens where the rows live."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_jdbc_table(spark: SparkSession, url: str, table: str, **options: str) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def register_views(spark: SparkSession, root: str, fmt: str = "parquet") -> list[str]:
    """Register every landing and stored table under ``root`` as a temporary
    view with its fixed schema, so further models can be written in SQL
    (``spark.sql("select ... from balance_sheet ...")``). Returns the names."""
    names = []
    for name in LANDING_SCHEMAS:
        read_landing(spark, root, name, fmt).createOrReplaceTempView(name)
        names.append(name)
    for name in STORED_SCHEMAS:
        read_stored(spark, root, name, fmt).createOrReplaceTempView(name)
        names.append(name)
    return names
