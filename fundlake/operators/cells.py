"""Landed statement cells: validation, per-fetch facts, and conforming.

``statement_cells`` holds one row per (fetch, period, line item). It is the
largest table, so every step here is arranged around a single shuffle by
``fetch_id``: a fetch is small (a few periods times a few dozen items), so
that key spreads evenly even when one ticker is fetched far more often than
the rest, and every per-fetch step after it (de-duplication, collision
checks, the empty-payload test, the pivot to contract columns) needs a key
that contains ``fetch_id`` and so runs without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.contracts import STATEMENTS, StatementContract
from fundlake.functions.columns import column_name, count_true, nan_to_null
from fundlake.operators.common import deal, partitions_for, unsorted_partitions_for
from fundlake.sources.store import materialize

FETCH_KEYS = ("fetch_id", "run_id", "symbol", "statement", "fetched_at")
CELL_COLUMNS = (*FETCH_KEYS, "pos", "period", "item", "value")


def by_fetch(cells: DataFrame, *extra: str) -> DataFrame:
    """Project the cell columns (plus ``extra``) and hash-partition them by fetch.

    Branches of one plan that call this with the same columns get identical
    shuffles, which Spark then runs once and reuses. The partitions are the more,
    the more cells there are (see :func:`unsorted_partitions_for`).
    """
    return deal(cells.select(*CELL_COLUMNS, *extra), "fetch_id", partitions=unsorted_partitions_for(cells))


def newest_fetch(cells: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, the fetch_id with the greatest fetched_at, then fetch_id.

    Spark sorts all it reads to compare pairs, but hashes single numbers. So the
    cells become a row a fetch first, and only those rows are sorted.
    """
    fetches = cells.groupBy(*keys, "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    newest = fetches.groupBy(*keys).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("newest"))
    return newest.select(*keys, "newest.fetch_id")


def newest_only(cells: DataFrame, *keys: str) -> DataFrame:
    """The cells of the fetch with the greatest fetched_at, then fetch_id, of
    each ``keys`` (by default each statement kind and ticker), partitioned by fetch.

    The choice needs a few narrow columns, aggregated before their shuffle, so
    the cells of older fetches are dropped where they are read. It is stored
    first: its size is then known, and Spark broadcasts it only when small.
    Otherwise it is dealt out first, and the cells meet it in as many partitions.
    """
    newest = newest_fetch(cells, *(keys or ("statement", "symbol")))
    chosen = materialize(newest.select("fetch_id"), "newest_fetches")
    partitions = unsorted_partitions_for(cells)
    if partitions > 1:
        chosen = deal(chosen, "fetch_id", partitions=partitions)
    kept = cells.select(*CELL_COLUMNS).join(chosen, "fetch_id", "left_semi")
    return deal(kept, "fetch_id", partitions=partitions)


def cell_groups(cells: DataFrame) -> DataFrame:
    """One row per (fetch, period, column name), from cells partitioned by fetch.

    Repeated rows count once. ``cells`` is the number of different cells that
    normalize to the same column (2 or more is a name collision); ``pos`` and
    ``value`` (NaN made NULL) are those of the cell when there is one. A fetch
    that came back empty keeps its one row, with a NULL column name.

    Every per-fetch fact is derived from this one frame, so all branches of a
    plan read the same shuffle and Spark runs it once.

    Nearly every group is a single cell, so grouping in hash tables would hold
    each cell several times. One sort holds it once: the last row of a group has
    seen all its cells.
    """
    named = cells.select(*CELL_COLUMNS, column_name("item").alias("column_name"))
    key = ["fetch_id", "period", "column_name", *[c for c in FETCH_KEYS if c != "fetch_id"]]
    order = Window.partitionBy(*key).orderBy("item", "pos", "value")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = named.select(
        *FETCH_KEYS, "period", "column_name",
        F.dense_rank().over(order).cast("bigint").alias("cells"),
        F.max("pos").over(so_far).alias("pos"),
        # Adding zero turns -0.0 into 0.0.
        F.max(nan_to_null("value") + 0.0).over(so_far).alias("value"),
        F.lead(F.lit(True)).over(order).alias("_more"),
    )
    return counted.where(F.col("_more").isNull()).drop("_more")


def usable_cells(groups: DataFrame) -> DataFrame:
    """Cell groups holding exactly one cell of a real line item."""
    return groups.where(F.col("column_name").isNotNull() & (F.col("cells") == 1))


def newest_period_cells(cells: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The usable cell groups of the newest fetch (greatest fetched_at, then
    fetch_id) that has any for each (statement, symbol, period), or only for the
    periods in ``wanted``, a narrow table with some of these columns.

    The fetches are chosen from a few narrow columns, so the cells of all others
    are dropped where they are read. Only where every name of a chosen fetch's
    period collides, which is rare, are the cells of older fetches read for it.
    The result is partitioned by ticker and period.
    """
    key = ["statement", "symbol", "period"]
    real = cells.where(F.col("item").isNotNull() & F.col("period").isNotNull())
    if wanted is not None:
        real = real.join(wanted, wanted.columns, "left_semi")
    newest = materialize(newest_fetch(real, *key), "newest_periods")
    fetched, partitions = ["fetch_id", "period"], partitions_for(real)
    picks = newest.select(*fetched)
    if partitions > 1:
        picks = deal(picks, *fetched, partitions=partitions)
    # All further steps are per fetched period, so they need no other shuffle.
    chosen = deal(real.select(*CELL_COLUMNS).join(picks, fetched, "left_semi"), *fetched, partitions=partitions)
    groups = materialize(usable_cells(cell_groups(chosen)), "newest_period_cells")
    lost = newest.select(*key).join(groups.select(*key).distinct(), key, "left_anti")
    if lost.isEmpty():
        return deal(groups, "symbol", "period")
    older = usable_cells(cell_groups(by_fetch(real.join(lost, key, "left_semi"))))
    order = Window.partitionBy(*key).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    ranked = older.withColumn("_rank", F.dense_rank().over(order)).where(F.col("_rank") == 1)
    return deal(groups.unionByName(ranked.drop("_rank")), "symbol", "period")


def normalized_cells(cells: DataFrame) -> DataFrame:
    """Validated long cells: one row per (fetch, period, column name), with
    repeats removed, NaN made NULL and name collisions left out."""
    groups = usable_cells(cell_groups(by_fetch(cells)))
    return groups.select(
        "fetch_id", "run_id", "symbol", "statement", "fetched_at", "pos", "period",
        "column_name", "value",
    )


def cell_quarantine(cells: DataFrame) -> DataFrame:
    """Landings no load can use: fetches that came back empty, and
    (fetch, period, column) groups holding two or more different cells."""
    groups = cell_groups(by_fetch(cells))
    empty = F.col("column_name").isNull()
    bad = groups.where(empty | (F.col("cells") >= 2))
    return bad.select(
        "fetch_id", "symbol", "statement",
        F.when(~empty, F.col("period")).alias("period"),
        "column_name",
        F.when(empty, F.lit("empty_payload")).otherwise(F.lit("name_collision")).alias("reason"),
        F.when(empty, F.lit(1)).otherwise(F.col("cells")).cast("bigint").alias("cells"),
    )


def facts_of(groups: DataFrame) -> DataFrame:
    """One row per fetch from its cell groups.

    ``empty``: the fetch returned nothing (a row with a NULL item) or two of
    its cells share a period and a column name. ``first_period``: the period
    listed at position 0. The groups are already partitioned by fetch, so
    this needs no shuffle.
    """
    return groups.groupBy(*FETCH_KEYS).agg(
        F.max(F.col("column_name").isNull() | (F.col("cells") >= 2)).alias("empty"),
        F.max(F.when(F.col("pos") == 0, F.col("period"))).alias("first_period"),
        F.max("period").alias("newest_period"),
    )


def fetch_facts(cells: DataFrame) -> DataFrame:
    """One row per fetch (see :func:`facts_of`) straight from landed cells."""
    return facts_of(cell_groups(by_fetch(cells)))


def newest_fetches(facts: DataFrame) -> DataFrame:
    """Per (statement, symbol), the fetch with the greatest fetched_at, then fetch_id.

    The facts hold one row per fetch, so this is a small aggregate; ``max``
    over a struct keeps partial aggregation, so a ticker fetched far more often
    than others is reduced on each partition before the shuffle.
    """
    order = F.struct("fetched_at", "fetch_id", "run_id", "empty", "first_period", "newest_period")
    agg = facts.groupBy("statement", "symbol").agg(F.max(order).alias("_newest"))
    return agg.select(
        "statement", "symbol",
        F.col("_newest.fetch_id").alias("fetch_id"),
        F.col("_newest.run_id").alias("run_id"),
        F.col("_newest.fetched_at").alias("fetched_at"),
        F.col("_newest.empty").alias("empty"),
        F.col("_newest.first_period").alias("first_period"),
        F.col("_newest.newest_period").alias("newest_period"),
    )


def newest_payloads(cells: DataFrame) -> DataFrame:
    """The payload each (statement, ticker) load would use, whether it is
    usable, and how many fetches the pair has."""
    counts = cells.groupBy("statement", "symbol").agg(F.count_distinct("fetch_id").alias("fetches"))
    n = newest_fetches(facts_of(cell_groups(newest_only(cells)))).join(counts, ["statement", "symbol"])
    return n.select("statement", "symbol", "fetch_id", "fetched_at", "fetches", "empty")


def fetch_periods(cells: DataFrame) -> DataFrame:
    """Per fetch with at least one item: the period listed first, the newest
    period, the number of periods, and whether periods strictly decrease with
    position (newest first)."""
    part = by_fetch(cells).where(F.col("item").isNotNull())
    per_period = part.select("fetch_id", "symbol", "statement", "pos", "period").distinct()
    w = Window.partitionBy("fetch_id").orderBy("pos", "period")
    ordered = per_period.withColumn("_prev", F.lag("period").over(w))
    step_ok = F.col("_prev").isNull() | (F.col("period") < F.col("_prev"))
    return ordered.groupBy("fetch_id", "symbol", "statement").agg(
        F.max(F.when(F.col("pos") == 0, F.col("period"))).alias("first_period"),
        F.max("period").alias("newest_period"),
        F.count_distinct("period").alias("periods"),
        F.min(step_ok).alias("newest_first"),
    )


def pivot_contract(groups: DataFrame, contract: StatementContract, keys: Sequence[str]) -> DataFrame:
    """Turn long cell groups into one row per ``keys`` with the contract's
    columns: the cell's value (NULL when NULL or NaN), 0.0 when absent.

    Each group of ``keys`` (one fetched period: a few dozen cells) collects
    its contract cells into a map, and the columns are read from the map, so
    absence (no key) and NULL (a key holding NULL) stay distinct. Items
    outside the contract are dropped inside the collect, so a period holding
    only such items still gives a row of zeros.
    """
    wanted = F.col("column_name").isin(list(contract.columns))
    entry = F.when(wanted, F.struct("column_name", "value"))
    maps = groups.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("_cells"))
    return maps.select(
        *keys,
        *[
            F.when(F.map_contains_key("_cells", c), F.col("_cells")[c]).otherwise(F.lit(0.0)).alias(c)
            for c in contract.columns
        ],
    )


def conformed(cells: DataFrame, contract: StatementContract) -> DataFrame:
    """Every fetched period of one statement kind, conformed to its contract.

    One row per (fetch, period) with at least one cell; rows of different
    fetches for the same ticker and period all stay. A colliding column counts
    as absent.
    """
    part = by_fetch(cells.where(F.col("statement") == contract.statement))
    groups = usable_cells(cell_groups(part))
    wide = pivot_contract(groups, contract, ["fetch_id", "symbol", "fetched_at", "period"])
    return wide.select(
        "fetch_id", "symbol", F.col("period").alias("last_updated"), *contract.columns,
        "fetched_at",
    )


def transpose_statements(cells: DataFrame) -> DataFrame:
    """One row per (fetch, period) holding a map of all its normalized cells."""
    groups = usable_cells(cell_groups(by_fetch(cells)))
    return groups.groupBy("fetch_id", "symbol", "statement", "period").agg(
        F.max("pos").alias("pos"),
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("items"),
    ).select("fetch_id", "symbol", "statement", "pos", "period", "items")


def line_item_catalog(cells: DataFrame) -> DataFrame:
    """Every line item seen per statement kind: how many fetches carry it,
    how many spellings it has, and whether a stored table keeps it."""
    named = (
        cells.where(F.col("item").isNotNull())
        .select("statement", "fetch_id", "item")
        .withColumn("column_name", column_name("item"))
    )
    contract_cols = [
        F.struct(F.lit(c.statement).alias("statement"), F.lit(col).alias("column_name"))
        for c in STATEMENTS for col in c.columns
    ]
    known = F.array(*contract_cols)
    agg = named.groupBy("statement", "column_name").agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.count_distinct("item").alias("spellings"),
    )
    return agg.withColumn(
        "in_contract",
        F.array_contains(known, F.struct(F.col("statement"), F.col("column_name"))),
    )


def contract_audit(cells: DataFrame) -> DataFrame:
    """Absent, NULL and zero values of each contract column over all fetched periods."""
    groups = usable_cells(cell_groups(by_fetch(cells)))
    periods = groups.groupBy("statement").agg(
        F.count_distinct("fetch_id", "period").alias("periods")
    )
    contract_rows = [
        F.struct(F.lit(c.statement).alias("statement"), F.lit(col).alias("column_name"))
        for c in STATEMENTS for col in c.columns
    ]
    spark = cells.sparkSession
    fields = spark.range(1).select(F.explode(F.array(*contract_rows)).alias("f")).select("f.*")
    stats = groups.groupBy("statement", "column_name").agg(
        F.count(F.lit(1)).alias("present"),
        count_true(F.col("value").isNull()).alias("nulls"),
        count_true(F.col("value") == 0).alias("zeros"),
    )
    joined = fields.join(periods, "statement", "left").join(
        stats, ["statement", "column_name"], "left"
    )
    periods_col = F.coalesce(F.col("periods"), F.lit(0)).cast("bigint")
    present = F.coalesce(F.col("present"), F.lit(0)).cast("bigint")
    return joined.select(
        "statement", "column_name", periods_col.alias("periods"),
        (periods_col - present).alias("absent"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.col("zeros"), F.lit(0)).cast("bigint").alias("zeros"),
    )
