"""The table store the loads append to.

A store is a folder of tables, one sub-folder per table, in Parquet (or any
file format Spark writes). Appends add files and never rewrite existing ones,
the append-only behaviour of the statement and snapshot histories. The same
calls work on a JDBC database through :class:`JdbcStore`.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from fundlake.contracts import STORED_SCHEMAS
from fundlake.sources.landing import read_with_schema, table_path, version_path
from fundlake.sources.paths import exists, names, touch


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Lineage cuts and job scratch tables live here, never on a machine-local
    disk, so they survive the loss of any executor. Where no checkpoint folder
    is set, a folder under the warehouse serves, which is shared as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_scratch")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "fundlake", f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str = "materialized", partition_by: str | None = None) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint folder
    and read it back, cutting its lineage.

    Loads read the table they append to; materializing the classified rows
    first keeps the report and the written rows from seeing the append. A
    written table (unlike an unpersisted ``checkpoint()``) computes the plan
    only once, survives the loss of any executor, and gives the optimizer
    real file sizes for the next join.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        # Later filters on this column read only the matching folders.
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def conform_for_storage(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and type; NaN is stored as NULL."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


class TableStore:
    """Tables under one root folder: ``root/<name>`` (or ``root/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def path(self, name: str) -> str:
        return table_path(self.root, name, self.fmt, self.spark)

    def exists(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The stored table with its contract schema; empty if it does not exist yet."""
        schema = schema or STORED_SCHEMAS[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return read_with_schema(self.spark, self.path(name), schema, self.fmt)

    def append(self, df: DataFrame, name: str, schema: StructType | None = None) -> None:
        """Append rows, creating the table if absent. Existing rows are never touched."""
        schema = schema or STORED_SCHEMAS[name]
        conform_for_storage(df, schema).write.mode("append").format(self.fmt).save(self.path(name))

    def replace(self, df: DataFrame, name: str, schema: StructType | None = None) -> None:
        """Rewrite a table from rows that may have been read from it.

        The new contents are written as a further version of the table. One
        empty file, created last, makes them the table; a rewrite that stops
        anywhere before leaves the table as it was. Earlier contents stay where
        they are; drop them when they aren't needed any more.
        """
        switched = version_path(self.root, name, "switched")
        last = (names(self.spark, switched) or ["0"])[-1]
        version = f"{int(last.split('-')[0]) + 1:06d}-{uuid.uuid4().hex[:12]}"
        rows = conform_for_storage(df, schema or STORED_SCHEMAS[name])
        rows.write.format(self.fmt).save(version_path(self.root, name, version))
        touch(self.spark, os.path.join(switched, version))


class TrialStore(TableStore):
    """A store for trial runs: it reads the tables of another folder in place,
    and keeps the rows that a run writes in a folder of its own."""

    def __init__(self, spark: SparkSession, root: str, source: str):
        super().__init__(spark, root)
        self.source = TableStore(spark, source)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        rewritten = names(self.spark, version_path(self.root, name, "switched"))
        if rewritten or not self.source.exists(name):
            return super().read(name, schema)
        given = conform_for_storage(self.source.read(name, schema), schema or STORED_SCHEMAS[name])
        return given.unionByName(super().read(name, schema)) if self.exists(name) else given


class JdbcStore:
    """The same append-only store over a JDBC database."""

    def __init__(self, spark: SparkSession, url: str, **options: str):
        self.spark = spark
        self.url = url
        self.options = options

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        schema = schema or STORED_SCHEMAS[name]
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", name)
        reader = reader.option("preferTimestampNTZ", "true")
        for k, v in self.options.items():
            reader = reader.option(k, v)
        df = reader.load()
        lowered = {c.lower(): c for c in df.columns}
        return df.select(
            *[F.col(lowered[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]
        )

    def append(self, df: DataFrame, name: str, schema: StructType | None = None) -> None:
        schema = schema or STORED_SCHEMAS[name]
        writer = conform_for_storage(df, schema).write.mode("append").format("jdbc")
        writer = writer.option("url", self.url).option("dbtable", name)
        for k, v in self.options.items():
            writer = writer.option(k, v)
        writer.save()


class CatalogStore:
    """The same append-only store over tables in the session catalog (a Hive
    metastore or Spark's own), read with ``spark.table`` and appended with
    ``saveAsTable``.

    With ``buckets``, new tables are stored in that many buckets by ticker. Joins
    and groups by ticker then read their rows where they lie, without a shuffle.
    """

    def __init__(self, spark: SparkSession, database: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.database = database or spark.catalog.currentDatabase()
        self.buckets = buckets

    def name(self, table: str) -> str:
        """Always qualified, so a temporary view of the same name cannot shadow it."""
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return bool(self.spark.catalog.tableExists(self.name(table)))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        schema = schema or STORED_SCHEMAS[table]
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        df = self.spark.table(self.name(table))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _described(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return {r.col_name: r.data_type for r in rows}

    def _writer(self, df: DataFrame, buckets: int | None) -> DataFrameWriter:
        if not buckets:
            return df.write.format("parquet")
        # A task then writes few buckets, and not a small file to each.
        return df.repartition(buckets, "symbol").write.format("parquet").bucketBy(buckets, "symbol").sortBy("symbol")

    def _buckets(self, table: str) -> int | None:
        """As the table was made; a new one as this store says."""
        if not self.exists(table):
            return self.buckets
        return int(self._described(table).get("Num Buckets", 0)) or None

    def append(self, df: DataFrame, table: str, schema: StructType | None = None) -> None:
        rows = conform_for_storage(df, schema or STORED_SCHEMAS[table])
        self._writer(rows, self._buckets(table)).mode("append").saveAsTable(self.name(table))

    def replace(self, df: DataFrame, table: str, schema: StructType | None = None) -> None:
        """Rewrite a table from rows that may have been read from it.

        They are written to a folder of their own, and the catalog then points
        the table there in one step. The folder from before stays.
        """
        schema = schema or STORED_SCHEMAS[table]
        if not self.exists(table):
            return self.append(df, table, schema)
        run = uuid.uuid4().hex[:12]
        fresh = re.sub("--[0-9a-f]{12}$", "", self._described(table)["Location"]) + f"--{run}"
        writer = self._writer(conform_for_storage(df, schema), self._buckets(table))
        # Only a table can be written in buckets. It is an external one, whose files stay when it goes.
        made = self.name(f"{table}_{run}")
        writer.option("path", fresh).saveAsTable(made)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{fresh}'")
        self.spark.sql(f"DROP TABLE {made}")
        self.spark.catalog.refreshTable(self.name(table))


def trial_store(spark: SparkSession, source: str, label: str) -> TrialStore:
    """A trial store over ``source`` under the checkpoint root. Production runs
    pass their own store instead."""
    return TrialStore(spark, scratch_dir(spark, label), source)


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh store under the checkpoint root for one job run."""
    return TableStore(spark, scratch_dir(spark, label))

