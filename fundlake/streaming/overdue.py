"""A watch over the landings: which company's next statement fails to arrive?"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.operators.universe import universe as universe_of
from fundlake.sources.landing import read_constituents
from fundlake.sources.paths import exists
from fundlake.sources.store import scratch_dir
from fundlake.streaming.landings import read_landing_stream, run_stream

KEY = ("statement", "symbol", "period")
FIRST_DDL = "statement string, symbol string, period timestamp_ntz, landed_at timestamp_ntz"
LAPSE_DDL = "statement string, symbol string, period timestamp_ntz, arrived_at timestamp_ntz, overdue_at timestamp_ntz"


def first_landings(cells: DataFrame, universe: DataFrame) -> DataFrame:
    """When each period of a listed company's statement first landed. These rows
    of different batches merge by their least time, in any order."""
    real = cells.where(F.col("item").isNotNull() & F.col("period").isNotNull())
    return real.join(universe, "symbol", "left_semi").groupBy(*KEY).agg(F.min("landed_at").alias("landed_at"))


def lapses(firsts: DataFrame, now: DataFrame, max_age_days: int = 200) -> DataFrame:
    """Arrivals that no later period followed within ``max_age_days``.

    A landing is an arrival if it brings a later period than any before it.
    ``now`` (one column, ``landed_at``) tells how far the landings have come. The
    windows hold a row per period of a company, however often it was fetched.
    """
    landed = firsts.groupBy(*KEY).agg(F.min("landed_at").alias("arrived_at"))
    landed = landed.groupBy("statement", "symbol", "arrived_at").agg(F.max("period").alias("period"))
    company = Window.partitionBy("statement", "symbol").orderBy("arrived_at")
    before = F.max("period").over(company.rowsBetween(Window.unboundedPreceding, -1))
    arrivals = landed.withColumn("before", before).where(F.col("before").isNull() | (F.col("period") > F.col("before")))
    due = arrivals.withColumn("next_at", F.lead("arrived_at").over(company)).withColumn(
        "overdue_at", F.col("arrived_at") + F.make_dt_interval(days=F.lit(max_age_days))
    )
    late = F.col("next_at").isNull() | (F.col("next_at") > F.col("overdue_at"))
    passed = F.col("overdue_at") < now.agg(F.max("landed_at")).scalar()
    return due.where(late & passed).select(*KEY, "arrived_at", "overdue_at")


def _saved(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(path) if exists(spark, path) else spark.createDataFrame([], ddl)


def watch_statements(
    spark: SparkSession, cells: DataFrame, universe: DataFrame, work: str, max_age_days: int = 200
) -> DataFrame:
    """Follow the stream ``cells`` and return the statements that are overdue.

    Each batch keeps only the periods it brought and how far it came, under its
    batch id, so a repeated batch changes nothing and the order of reading
    doesn't matter. It then reports, under ``reports``, the lapses that weren't
    reported before. Time passes with any company's landings, so a lapse is noticed
    even if nothing more lands for the company itself. Should a landing that is read
    late show that a statement had come in time after all, its report stays,
    but the returned table no longer holds it.
    """
    firsts, clock, reports = (os.path.join(work, name) for name in ("firsts", "clock", "reports"))

    def overdue() -> DataFrame:
        now = _saved(spark, clock, "landed_at timestamp_ntz")
        return lapses(_saved(spark, firsts, FIRST_DDL), now, max_age_days)

    def note(batch: DataFrame, batch_id: int) -> None:
        own = f"batch={batch_id}"
        first_landings(batch, universe).write.mode("overwrite").parquet(os.path.join(firsts, own))
        batch.agg(F.max("landed_at").alias("landed_at")).write.mode("overwrite").parquet(os.path.join(clock, own))
        told = _saved(spark, reports, f"{LAPSE_DDL}, batch bigint").where(F.col("batch") < batch_id)
        new = overdue().join(told, list(KEY), "left_anti")
        new.write.mode("overwrite").parquet(os.path.join(reports, own))

    run_stream(cells.writeStream.foreachBatch(note), os.path.join(work, "checkpoint"))
    return overdue()


def overdue_statements(spark: SparkSession, root: str) -> DataFrame:
    """Listed companies whose next statement failed to arrive within 200 days."""
    cells = read_landing_stream(spark, root, "statement_cells")
    universe = universe_of(read_constituents(spark, root))
    return watch_statements(spark, cells, universe, scratch_dir(spark, "overdue-statements"))
