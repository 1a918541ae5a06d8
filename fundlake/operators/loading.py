"""Incremental statement loads as set operations over all tickers at once.

A load compares each listed ticker's newest payload with the newest period
already stored for it (its *mark*) and appends the payload's first period
when it is newer. Here that decision is one plan: the newest fetch per ticker
(an aggregate over per-fetch facts), the marks (an aggregate over the stored
table), and two left joins onto the universe. Nothing loops over tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.contracts import MISSING, SKIPPED, WRITTEN, StatementContract
from fundlake.functions.columns import count_true
from fundlake.operators.cells import (
    cell_groups,
    facts_of,
    newest_fetches,
    newest_only,
    pivot_contract,
    usable_cells,
)

INCREMENTAL, BOOTSTRAP, BACKFILL = "incremental", "bootstrap", "backfill"


def high_water_marks(stored: DataFrame) -> DataFrame:
    """Per stored ticker: ``mark`` = newest period (NULL when all are NULL),
    ``rows`` = stored rows, repeats included. Any stored row makes a ticker
    known, even with a NULL mark."""
    return stored.groupBy("symbol").agg(
        F.max("last_updated").alias("mark"), F.count(F.lit(1)).alias("rows")
    )


def unseen_symbols(universe: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed tickers with no stored row."""
    return universe.join(stored.select("symbol"), "symbol", "left_anti")


def load_status(
    universe: DataFrame,
    payloads: DataFrame,
    marks: DataFrame,
    mode: str = INCREMENTAL,
    payload_keys: tuple[str, ...] = ("symbol",),
    mark_keys: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """Status of every listed ticker, tested in order:

    * no payload, an empty payload, or (except when bootstrapping) no stored
      row: ``missing``;
    * a non-NULL mark at or after the payload's first period: ``skipped``;
    * otherwise ``written``.

    ``payloads`` has one row per ticker (the newest fetch, see
    :func:`newest_fetches`); ``marks`` comes from :func:`high_water_marks`.
    To classify several statements at once, give ``universe`` extra key
    columns and name them in ``payload_keys`` and ``mark_keys``.
    """
    p = payloads.select(*payload_keys, "fetch_id", "run_id", "empty", "first_period")
    m = marks.select(*mark_keys, "mark", F.lit(True).alias("_known"))
    df = universe.join(p, list(payload_keys), "left").join(m, list(mark_keys), "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    no_payload = F.col("fetch_id").isNull() | F.coalesce(F.col("empty"), F.lit(False))
    missing = no_payload if mode == BOOTSTRAP else (no_payload | ~known)
    skipped = F.col("mark").isNotNull() & (F.col("first_period") <= F.col("mark"))
    status = (
        F.when(missing, F.lit(MISSING))
        .when(F.coalesce(skipped, F.lit(False)), F.lit(SKIPPED))
        .otherwise(F.lit(WRITTEN))
    )
    period = F.when(~F.coalesce(F.col("empty"), F.lit(True)), F.col("first_period"))
    extra = [c for c in universe.columns if c != "symbol"]
    return df.select(
        *extra, "symbol", status.alias("status"), period.alias("period"), "mark",
        known.alias("known"), "fetch_id", "run_id",
    )


def newest_groups(cells: DataFrame, contract: StatementContract) -> DataFrame:
    """Cell groups of one statement kind, shuffled once by fetch, of each
    ticker's newest fetch only, which is all a load looks at."""
    return cell_groups(newest_only(cells.where(F.col("statement") == contract.statement)))


def plan_load(
    universe: DataFrame,
    cells: DataFrame,
    stored: DataFrame,
    contract: StatementContract,
    mode: str = INCREMENTAL,
    groups: DataFrame | None = None,
    by: str = "position",
) -> DataFrame:
    """The classified load: one row per listed ticker with its status, plus
    the contract values of every row it writes.

    Incremental and bootstrap loads write the payload's first period;
    backfill writes every payload period newer than the mark (all of them when
    the mark is NULL), for known tickers with a usable payload, and gives one
    row per written period (or one status row for a ticker that wrote
    nothing). Output columns: ``status``, ``mark``, ``fetch_id`` and the stored
    columns (``symbol``, ``last_updated`` and the measures, NULL unless written).

    Only the newest fetches' cells are shuffled, once, by fetch. Per-fetch facts, the newest fetch
    per ticker and the pivot of that fetch's cells all derive from the same
    cell groups, and the pivot is keyed by fetch, so it meets the statuses in
    one join instead of feeding back through them. Pass ``groups`` (from
    :func:`newest_groups`, typically persisted) to share them with other plans.

    ``by="position"`` takes the period listed first, trusting the provider to
    list newest first; ``by="date"`` takes the latest period of the payload,
    so a payload listed oldest first still loads its newest quarter.
    """
    if groups is None:
        groups = newest_groups(cells, contract)
    newest = newest_fetches(facts_of(groups))
    if by == "date":
        newest = newest.withColumn("first_period", F.col("newest_period"))
    elif by != "position":
        raise ValueError(f"by must be 'position' or 'date', not {by!r}")
    status = load_status(
        universe, newest, high_water_marks(stored), BOOTSTRAP if mode == BOOTSTRAP else INCREMENTAL
    )
    usable = usable_cells(groups)
    if mode == BACKFILL:
        # Every period of each ticker's newest fetch.
        picked = usable.join(newest.select("fetch_id"), "fetch_id", "left_semi")
    else:
        # Only the first listed period of each ticker's newest fetch.
        picked = usable.join(
            newest.select("fetch_id", F.col("first_period").alias("period")),
            ["fetch_id", "period"], "left_semi",
        )
    wide = pivot_contract(picked, contract, ["fetch_id", "period"]).withColumnRenamed("period", "row_period")
    joined = status.drop("period").join(wide, "fetch_id", "left")
    if mode == BACKFILL:
        eligible = F.col("known") & (F.col("status") != MISSING) & F.col("row_period").isNotNull()
        newer = eligible & (F.col("mark").isNull() | (F.col("row_period") > F.col("mark")))
        per_ticker = Window.partitionBy("symbol")
        flagged = joined.withColumn("_write", F.coalesce(newer, F.lit(False)))
        flagged = flagged.withColumn("_any", F.max("_write").over(per_ticker))
        flagged = flagged.withColumn(
            "_first", F.row_number().over(per_ticker.orderBy(F.col("row_period").asc_nulls_first())) == 1
        )
        flagged = flagged.withColumn(
            "status",
            F.when(F.col("status") == MISSING, F.lit(MISSING))
            .when(F.col("_any"), F.lit(WRITTEN))
            .otherwise(F.lit(SKIPPED)),
        )
        # Each written row, plus one status row for a ticker that wrote nothing.
        out = flagged.where(F.col("_write") | (~F.col("_any") & F.col("_first")))
        write = F.col("_write")
    else:
        out = joined
        write = F.col("status") == WRITTEN
    measures = [F.when(write, F.col(c)).alias(c) for c in contract.columns]
    return out.select(
        "status", "mark", F.when(write, F.col("fetch_id")).alias("fetch_id"),
        "symbol", F.when(write, F.col("row_period")).alias("last_updated"), *measures,
    )


def load_report(classified: DataFrame, key: str = "symbol") -> DataFrame:
    """One row: tickers written (``submissions``), skipped and missing; 0, never NULL."""
    per_ticker = classified.select(key, "status").distinct()
    return per_ticker.agg(
        count_true(F.col("status") == WRITTEN).alias("submissions"),
        count_true(F.col("status") == SKIPPED).alias("skipped"),
        count_true(F.col("status") == MISSING).alias("missing"),
    )


def written_rows(classified: DataFrame, contract: StatementContract) -> DataFrame:
    return classified.where(
        (F.col("status") == WRITTEN) & F.col("fetch_id").isNotNull()
    ).select(*contract.stored_columns)


def replay_plan(
    universe: DataFrame,
    cells: DataFrame,
    stored: DataFrame,
    contract: StatementContract,
    runs: DataFrame,
    order: tuple[str, ...] = ("started_at", "run_id"),
) -> DataFrame:
    """Rows that replaying the runs in ``runs`` one after another would append.

    Run k appends a ticker's first period when the ticker is known, its newest
    fetch of run k is usable, and the period is after the mark left by the
    runs before it. A ticker's mark only ever moves to a newer period, so the
    mark before run k is the greatest of the stored mark and the first periods
    of its usable fetches in runs before k: a running maximum over the
    ticker's runs. The window holds one row per (ticker, run), so its size is
    bounded by the number of runs, not by how often a ticker is fetched.
    """
    kind = cells.where(F.col("statement") == contract.statement)
    kind = kind.join(runs.select("run_id"), "run_id", "left_semi")
    groups = cell_groups(newest_only(kind, "run_id", "symbol"))
    per_run = newest_per_run(facts_of(groups))
    marks = high_water_marks(stored).select("symbol", "mark")
    ranked_runs = runs.select("run_id", *[F.col(c).alias(f"_o_{c}") for c in order if c != "run_id"])
    df = (
        per_run.join(universe, "symbol", "left_semi")
        .join(marks, "symbol")  # known tickers only; unknown ones are never written
        .join(ranked_runs, "run_id")
    )
    order_cols = [F.col(f"_o_{c}") for c in order if c != "run_id"] + [F.col("run_id")]
    w = Window.partitionBy("symbol").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    usable_period = F.when(~F.col("empty"), F.col("first_period"))
    df = df.withColumn("_earlier", F.max(usable_period).over(w))
    prior = F.greatest(F.col("mark"), F.col("_earlier"))
    write = ~F.col("empty") & (prior.isNull() | (F.col("first_period") > prior))
    chosen = df.where(write).select(
        "run_id", "symbol", "fetch_id", F.col("first_period").alias("period")
    )
    # Conformed where the cells lie, so that a row a period meets the choice and not each cell.
    wide = pivot_contract(usable_cells(groups), contract, ["fetch_id", "period"])
    return chosen.join(wide, ["fetch_id", "period"], "left").select(
        "run_id", "symbol", F.col("period").alias("last_updated"), *contract.columns
    )


def newest_per_run(facts: DataFrame) -> DataFrame:
    """Per (run, ticker) the fetch with the greatest fetched_at, then fetch_id."""
    order = F.struct("fetched_at", "fetch_id", "empty", "first_period")
    agg = facts.groupBy("run_id", "symbol").agg(F.max(order).alias("_n"))
    return agg.select(
        "run_id", "symbol",
        F.col("_n.fetch_id").alias("fetch_id"),
        F.col("_n.empty").alias("empty"),
        F.col("_n.first_period").alias("first_period"),
    )
