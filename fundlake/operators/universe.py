"""The index universe: scraped constituent records reduced to tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import clean_symbol, count_true


def universe(constituents: DataFrame) -> DataFrame:
    """Each listed ticker once, with every newline removed. Nothing else is
    changed: case and punctuation (such as ``.B`` share classes) are part of
    the ticker, and an empty result stays as ''."""
    return constituents.select(clean_symbol("symbol").alias("symbol")).distinct()


def clean_universe(constituents: DataFrame) -> DataFrame:
    """Tickers with the number of raw records that clean to each."""
    return constituents.groupBy(clean_symbol("symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("records")
    )


def universe_audit(constituents: DataFrame) -> DataFrame:
    """One row describing the raw records: newlines, exact repeats, and
    tickers listed more than once. Counts are 0 on empty input."""
    cols = constituents.columns
    per_row = constituents.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_row = per_row.withColumn("symbol_clean", clean_symbol("symbol"))
    per_symbol = per_row.groupBy("symbol_clean").agg(
        F.sum("_copies").alias("_records"),
        F.sum(F.when(F.col("symbol").contains("\n"), F.col("_copies")).otherwise(0)).alias("_nl"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return per_symbol.agg(
        F.coalesce(F.sum("_records"), F.lit(0)).cast("bigint").alias("raw_records"),
        F.coalesce(F.sum("_nl"), F.lit(0)).cast("bigint").alias("with_newline"),
        F.coalesce(F.sum(F.col("_records") - F.col("_distinct_rows")), F.lit(0))
        .cast("bigint").alias("exact_repeats"),
        F.count(F.lit(1)).cast("bigint").alias("clean_symbols"),
        count_true(F.col("_records") >= 2).alias("multi_listed"),
    )
