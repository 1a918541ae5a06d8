"""Audit jobs over the stored histories and the statuses loads would give.

Each function takes ``(spark, root)``, where ``root`` holds the stored and
landing tables, and returns a lazy DataFrame. Nothing here writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.contracts import EQUITY_TABLE, STATEMENTS
from fundlake.operators import figures, history, loading, renames, scoring, timeline
from fundlake.operators.cells import cell_groups, facts_of, fetch_facts, newest_fetches, newest_only, newest_period_cells
from fundlake.operators.common import table_max, union_all, with_dataset
from fundlake.operators.universe import universe as universe_of
from fundlake.sources.landing import read_cells, read_constituents, read_load_runs, read_stored


def _universe(spark: SparkSession, root: str) -> DataFrame:
    return universe_of(read_constituents(spark, root))


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Per statement table and stored ticker: the newest period and the row count."""
    return union_all([
        with_dataset(loading.high_water_marks(read_stored(spark, root, c.table)), c.table)
        for c in STATEMENTS
    ])


def _statuses(spark: SparkSession, root: str) -> DataFrame:
    """Status of every (statement table, listed ticker), in one pass over the
    cells: the universe is fanned out to the three statement kinds and meets
    the newest fetches of all kinds and the marks of all tables in two joins."""
    kinds = F.array(*[
        F.struct(F.lit(c.table).alias("dataset"), F.lit(c.statement).alias("statement"))
        for c in STATEMENTS
    ])
    pairs = _universe(spark, root).select("symbol", F.explode(kinds).alias("k")).select(
        "k.dataset", "k.statement", "symbol"
    )
    newest = newest_fetches(facts_of(cell_groups(newest_only(read_cells(spark, root)))))
    marks = union_all([
        with_dataset(loading.high_water_marks(read_stored(spark, root, c.table)), c.table)
        for c in STATEMENTS
    ])
    status = loading.load_status(
        pairs, newest, marks,
        payload_keys=("statement", "symbol"), mark_keys=("dataset", "symbol"),
    )
    return status.drop("statement")


def statement_load_status(spark: SparkSession, root: str) -> DataFrame:
    """Status each incremental load would give every listed ticker, without writing."""
    return _statuses(spark, root).select("dataset", "symbol", "status", "period", "mark")


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Written, skipped and missing counts per statement load."""
    s = _statuses(spark, root)
    return s.groupBy("dataset").agg(
        F.count_if(F.col("status") == "written").cast("bigint").alias("submissions"),
        F.count_if(F.col("status") == "skipped").cast("bigint").alias("skipped"),
        F.count_if(F.col("status") == "missing").cast("bigint").alias("missing"),
    )


def unseen_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers with no stored history in each statement table."""
    universe = _universe(spark, root)
    return union_all([
        with_dataset(loading.unseen_symbols(universe, read_stored(spark, root, c.table)), c.table)
        for c in STATEMENTS
    ])


def duplicate_statement_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored (symbol, period) keys written more than once, with row and version counts."""
    return union_all([
        with_dataset(history.duplicate_keys(read_stored(spark, root, c.table)), c.table)
        for c in STATEMENTS
    ])


def period_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing quarters between consecutive stored periods of each ticker and table."""
    return union_all([
        with_dataset(history.period_gaps(read_stored(spark, root, c.table)), c.table)
        for c in STATEMENTS
    ])


def stale_statements(spark: SparkSession, root: str, max_age_days: int = 200) -> DataFrame:
    """Listed tickers whose newest stored period is NULL or more than
    ``max_age_days`` older than the latest load run's start."""
    universe = _universe(spark, root)
    as_of = table_max(read_load_runs(spark, root), "started_at")
    return union_all([
        with_dataset(history.stale_marks(universe, read_stored(spark, root, c.table), as_of, max_age_days), c.table)
        for c in STATEMENTS
    ])


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of tickers no longer listed, per table."""
    universe = _universe(spark, root)
    tables = [c.table for c in STATEMENTS] + [EQUITY_TABLE]
    return union_all([
        with_dataset(history.orphan_symbols(universe, read_stored(spark, root, t)), t) for t in tables
    ])


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers missing from the newest snapshot run, with when they were last seen."""
    return history.snapshot_gaps(_universe(spark, root), read_stored(spark, root, EQUITY_TABLE))


def market_cap_changes(spark: SparkSession, root: str) -> DataFrame:
    """Relative change in market value between the two newest snapshot times."""
    return history.market_cap_changes(read_stored(spark, root, EQUITY_TABLE))


def ttm_income(spark: SparkSession, root: str) -> DataFrame:
    """Trailing four-quarter revenue, EBIT and net income per ticker and period."""
    return history.ttm_income(read_stored(spark, root, "income_sheet"))


def restatement_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored values that differ from the newest fetch of the same period,
    for all three statement tables from one pass over the cells."""
    stored = {c: read_stored(spark, root, c.table) for c in STATEMENTS}
    return history.restatements_long(stored, newest_period_cells(read_cells(spark, root)))


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per listed ticker: which stored tables hold it, whether the newest
    snapshot does, and how many statement kinds it has a usable fetch for."""
    universe = _universe(spark, root)
    flags = []
    for name, c in (("in_balance", "balance_sheet"), ("in_income", "income_sheet"), ("in_cashflow", "cashflow")):
        flags.append((name, read_stored(spark, root, c).select("symbol").distinct()))
    equity = read_stored(spark, root, EQUITY_TABLE)
    flags.append(("in_latest_snapshot", scoring.latest_snapshot(equity).select("symbol").distinct()))
    out = universe
    for name, present in flags:
        out = out.join(present.withColumn(name, F.lit(True)), "symbol", "left")
    fetched = (
        fetch_facts(read_cells(spark, root)).where(~F.col("empty"))
        .groupBy("symbol").agg(F.count_distinct("statement").alias("fetched_statements"))
    )
    out = out.join(fetched, "symbol", "left")
    return out.select(
        "symbol",
        *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n, _ in flags],
        F.coalesce(F.col("fetched_statements"), F.lit(0)).cast("bigint").alias("fetched_statements"),
    )


def latest_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per listed company with its newest stored figures."""
    universe = _universe(spark, root)
    bal = scoring.newest_balance(read_stored(spark, root, "balance_sheet")).select(
        "symbol", F.col("last_updated").alias("balance_period"),
        "total_assets", "working_capital", "retained_earnings", "current_liabilities",
    )
    inc = scoring.newest_income(read_stored(spark, root, "income_sheet")).select(
        "symbol", F.col("last_updated").alias("income_period"), "total_revenue", "ebit", "net_income",
    )
    cf = scoring.newest_cashflow(read_stored(spark, root, "cashflow")).select(
        "symbol", F.col("last_updated").alias("cashflow_period"), "operating_cash_flow", "free_cash_flow",
    )
    eq = read_stored(spark, root, EQUITY_TABLE)
    snap = scoring.newest_per_symbol_snapshot(eq).select(
        "symbol", F.col("last_updated").alias("snapshot_at"), "shortname", "sector", "marketcap",
    )
    out = universe.join(bal, "symbol", "left").join(inc, "symbol", "left")
    out = out.join(cf, "symbol", "left").join(snap, "symbol", "left")
    return out.select(
        "symbol", "balance_period", "total_assets", "working_capital", "retained_earnings",
        "current_liabilities", "income_period", "total_revenue", "ebit", "net_income",
        "cashflow_period", "operating_cash_flow", "free_cash_flow", "snapshot_at", "shortname",
        "sector", "marketcap",
    )


def item_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value of every stored line item with the time span in which it was the newest known."""
    return timeline.item_history(read_cells(spark, root))


def renamed_companies(spark: SparkSession, root: str) -> DataFrame:
    """What became of tickers that left the snapshots: listed, gone, or renamed."""
    return renames.renamed_companies(_universe(spark, root), read_stored(spark, root, "equity_info"))


def value_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Fetched figures far outside what the company usually reports for the line item."""
    return figures.value_outliers(read_cells(spark, root))
