"""Audits of the stored histories.

The stored tables are append-only and do not enforce their natural key
(symbol, last_updated), so these jobs find repeats, gaps, stale or orphaned
tickers and restatements that the incremental loads skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import month_number
from fundlake.operators.common import desc_nulls_last, newest_per, table_max, union_all


def duplicate_keys(stored: DataFrame) -> DataFrame:
    """Keys (symbol, last_updated) stored two or more times, with the number
    of rows and of distinct full rows among them."""
    dated = stored.where(F.col("last_updated").isNotNull())
    per_row = dated.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("symbol", "last_updated").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("rows") >= 2)


def period_gaps(stored: DataFrame) -> DataFrame:
    """Missing quarters between consecutive stored periods of each ticker.

    The window runs over distinct (symbol, period) pairs, one row per stored
    quarter, so a ticker with many repeated rows adds no window work.
    """
    periods = stored.where(F.col("last_updated").isNotNull()).select("symbol", "last_updated").distinct()
    w = Window.partitionBy("symbol").orderBy("last_updated")
    paired = periods.withColumn("gap_start", F.lag("last_updated").over(w))
    months = month_number("last_updated") - month_number("gap_start")
    gaps = paired.where(F.col("gap_start").isNotNull() & (months > 3))
    missing = F.greatest(F.floor(months / 3) - 1, F.lit(0)).cast("bigint")
    return gaps.select(
        "symbol", "gap_start", F.col("last_updated").alias("gap_end"), missing.alias("missing_quarters")
    )


def stale_marks(universe: DataFrame, stored: DataFrame, as_of, max_age_days: int = 200) -> DataFrame:
    """Listed tickers with stored rows whose newest period is NULL or older
    than ``as_of`` minus ``max_age_days``."""
    marks = stored.join(universe, "symbol", "left_semi").groupBy("symbol").agg(
        F.max("last_updated").alias("mark")
    )
    cutoff = as_of - F.make_dt_interval(days=F.lit(max_age_days))
    stale = marks.where(F.col("mark").isNull() | (F.col("mark") < cutoff))
    # Zone-less arithmetic: the answer does not depend on the session time zone.
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("mark"), as_of) / F.lit(86_400_000_000)).cast("bigint")
    return stale.select("symbol", "mark", days.alias("days_old"))


def orphan_symbols(universe: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored tickers that are not listed, with their stored row counts."""
    return stored.join(universe, "symbol", "left_anti").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows")
    )


def snapshot_gaps(universe: DataFrame, equity: DataFrame) -> DataFrame:
    """Listed tickers absent from the newest snapshot run, with the last time
    any snapshot held them."""
    newest = table_max(equity, "last_updated")
    present = equity.where(F.col("last_updated") == newest).select("symbol")
    last_seen = equity.groupBy("symbol").agg(F.max("last_updated").alias("last_seen"))
    gaps = universe.join(present, "symbol", "left_anti")
    return gaps.join(last_seen, "symbol", "left").select("symbol", "last_seen")


def market_cap_changes(equity: DataFrame) -> DataFrame:
    """Relative change in market value between the two newest snapshot times."""
    t2 = table_max(equity, "last_updated")
    t1 = equity.where(F.col("last_updated") < t2).agg(F.max("last_updated")).scalar()
    two = equity.where((F.col("last_updated") == t1) | (F.col("last_updated") == t2))
    caps = two.groupBy("symbol").agg(
        F.max(F.when(F.col("last_updated") == t1, F.col("marketcap"))).alias("previous_marketcap"),
        F.max(F.when(F.col("last_updated") == t2, F.col("marketcap"))).alias("current_marketcap"),
        F.max(F.col("last_updated") == t1).alias("_at1"),
        F.max(F.col("last_updated") == t2).alias("_at2"),
    ).where(F.col("_at1") & F.col("_at2"))
    prev = F.col("previous_marketcap").cast("double")
    change = F.when(prev != 0, F.col("current_marketcap").cast("double") / prev - 1)
    return caps.select("symbol", "previous_marketcap", "current_marketcap", change.alias("change"))


def ttm_income(income: DataFrame) -> DataFrame:
    """Trailing four-quarter revenue, EBIT and net income per ticker and period.

    One row per distinct (symbol, period) is kept first (greatest revenue,
    then EBIT, then net income), so the per-ticker window holds one row per
    quarter. A period P qualifies when exactly four periods fall in
    (P - 12 months, P]: the third earlier period is inside, the fourth is not.
    """
    measures = ("total_revenue", "ebit", "net_income")
    dated = income.where(F.col("last_updated").isNotNull())
    per_period = newest_per(dated, ["symbol", "last_updated"], desc_nulls_last(*measures))
    w = Window.partitionBy("symbol").orderBy("last_updated")
    start = F.col("last_updated") - F.expr("INTERVAL 12 MONTHS")
    df = per_period.select(
        "symbol", "last_updated", *measures,
        *[F.lag("last_updated", k).over(w).alias(f"_p{k}") for k in (3, 4)],
        *[F.lag(c, k).over(w).alias(f"_{c}{k}") for c in measures for k in (1, 2, 3)],
    )
    def inside(k: int):
        return F.col(f"_p{k}").isNotNull() & (F.col(f"_p{k}") > start)

    four = inside(3) & ~F.coalesce(inside(4), F.lit(False))
    total = {c: F.col(c) + F.col(f"_{c}1") + F.col(f"_{c}2") + F.col(f"_{c}3") for c in measures}
    return df.where(four).select(
        "symbol", "last_updated",
        total["total_revenue"].alias("ttm_revenue"),
        total["ebit"].alias("ttm_ebit"),
        total["net_income"].alias("ttm_net_income"),
    )


def restatements_long(stored_tables: dict, groups: DataFrame) -> DataFrame:
    """Stored values that differ from the newest fetch of the same period,
    for several statement tables in one pass over the cells.

    ``stored_tables`` maps a contract to its stored history; ``groups`` are the
    newest usable cells of each period (see
    :func:`fundlake.operators.cells.newest_period_cells`) of all statement kinds.
    They become one small map per period; each stored key with exactly one
    distinct row meets it as one row, and only then are its values taken apart
    and looked up in the map, a missing cell reading as 0.0 as it would when conformed.
    """
    maps = groups.groupBy("statement", "symbol", "period").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("_cells")
    )
    wide = []
    for contract, stored in stored_tables.items():
        distinct = stored.where(F.col("last_updated").isNotNull()).distinct()
        per_key = Window.partitionBy("symbol", "last_updated")
        single = distinct.withColumn("_v", F.count(F.lit(1)).over(per_key)).where(F.col("_v") == 1)
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in contract.columns
        ])
        wide.append(single.select(
            F.lit(contract.table).alias("dataset"), F.lit(contract.statement).alias("statement"),
            "symbol", F.col("last_updated").alias("period"), pairs.alias("pairs"),
        ))
    joined = union_all(wide).join(maps, ["statement", "symbol", "period"])
    keyed = joined.select("dataset", "symbol", "period", "_cells", F.inline("pairs"))
    fetched = F.when(F.map_contains_key("_cells", F.col("column_name")), F.col("_cells")[F.col("column_name")])
    out = keyed.select(
        "dataset", "symbol", "period", "column_name", "stored_value",
        fetched.otherwise(F.lit(0.0)).alias("fetched_value"),
    )
    return out.where(~F.col("stored_value").eqNullSafe(F.col("fetched_value")))
