"""What was known about every line item, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.contracts import STATEMENTS
from fundlake.operators.cells import by_fetch, cell_groups, usable_cells
from fundlake.operators.common import deal, partitions_for
from fundlake.sources.store import materialize

PERIOD = ("statement", "symbol", "period")


def fetched_periods(cells: DataFrame) -> DataFrame:
    """One row per fetched period of a stored statement: ``known_at`` (when its
    fetch first landed), ``version`` (later fetches are greater) and ``items``,
    the stored columns in order with their values, 0.0 for absent ones."""
    columns = F.when(F.lit(False), F.array().cast("array<string>"))
    for contract in STATEMENTS:
        columns = columns.when(F.col("statement") == contract.statement, F.array(*map(F.lit, contract.columns)))
    kept = cells.where(F.col("statement").isin([c.statement for c in STATEMENTS]))
    landed = kept.groupBy("fetch_id").agg(F.min("landed_at").alias("known_at"))
    groups = usable_cells(cell_groups(by_fetch(kept))).where(F.col("period").isNotNull())
    entry = F.when(F.array_contains(columns, F.col("column_name")), F.struct("column_name", "value"))
    found = groups.groupBy("fetch_id", "fetched_at", *PERIOD).agg(F.map_from_entries(F.collect_list(entry)).alias("found"))
    items = F.transform(columns, lambda c: F.struct(
        c.alias("column_name"), F.when(F.map_contains_key("found", c), F.col("found")[c]).otherwise(0.0).alias("value")
    ))
    version = F.struct("fetched_at", "fetch_id")
    return found.join(landed, "fetch_id").select(*PERIOD, "known_at", version.alias("version"), items.alias("items"))


def item_history(cells: DataFrame) -> DataFrame:
    """Every value of every stored line item with the time span in which it was
    the newest known: ``known_from`` inclusive, ``known_to`` exclusive and NULL
    while the value still stands.

    A fetch counts from its first landing on, and a late landing of an older
    fetch never replaces a newer one's value. Spans of one item and period
    neither overlap nor leave gaps. No cells give no rows.

    A company can be fetched any number of times, so its fetches are first cut
    down day by day, to those that changed something. Only the windows that put
    the days in order hold a whole company and period: a row a day, and one a change.
    """
    day = [*PERIOD, "day"]
    rows = materialize(fetched_periods(cells).withColumn("day", F.to_date("known_at")), "fetched_periods")
    days = rows.groupBy(*day).agg(F.max("version").alias("best"))
    earlier = Window.partitionBy(*PERIOD).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*day, F.max("best").over(earlier).alias("before"))
    # The frame of an ordered window ends with the rows of the same time.
    within = Window.partitionBy(*day).orderBy("known_at")
    # A stored period takes about as much room as the cells behind it.
    partitions = partitions_for(cells)
    newest = deal(rows, *day, partitions=partitions).join(days, day).withColumn("best", F.max("version").over(within)).where(
        (F.col("version") == F.col("best")) & (F.col("before").isNull() | (F.col("version") > F.col("before")))
    )
    last = F.col("last")
    changed = newest.withColumn("last", F.lag("items").over(within)).withColumn("items", F.filter(
        "items", lambda item, i: last.isNull() | ~item["value"].eqNullSafe(F.get(last, i)["value"])
    ))
    values = changed.select(*PERIOD, F.col("known_at").alias("known_from"), F.inline("items"))
    values = deal(values, *PERIOD, "column_name", partitions=partitions)
    item = Window.partitionBy(*PERIOD, "column_name").orderBy("known_from")
    known = F.struct("value")
    values = values.withColumn("last", F.lag(known).over(item)).where(
        last.isNull() | ~F.col("value").eqNullSafe(last["value"])
    )
    return values.select(
        *PERIOD, "column_name", "value", "known_from", F.lead("known_from").over(item).alias("known_to")
    )
