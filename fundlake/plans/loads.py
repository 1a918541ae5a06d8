"""Load jobs: classify, materialize, append, report.

Every load follows the same order. The classified rows are computed once and
materialized into the checkpoint folder *before* anything is appended, since
the load reads the very table it appends to: a lazy report evaluated after the
append would see the new marks and find nothing to write. Appends only add
files, so a load that fails part-way can be rerun: tickers already written
are then skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.contracts import (
    BALANCE,
    CASHFLOW,
    EQUITY_COLUMNS,
    EQUITY_TABLE,
    INCOME,
    LANDING_SCHEMAS,
    STATEMENTS,
    StatementContract,
    schema_of,
)
from fundlake.operators import loading, profiles, scoring
from fundlake.operators.cells import cell_groups, newest_only, newest_period_cells, pivot_contract
from fundlake.operators.common import union_all
from fundlake.operators.universe import universe as universe_of
from fundlake.sources.landing import (
    read_cells,
    read_constituents,
    read_load_runs,
    read_profiles,
)
from fundlake.sources.store import TableStore, materialize, trial_store

REPORT_SCHEMA = schema_of(
    "dataset string, submissions bigint, skipped bigint, missing bigint, reported_at timestamp_ntz"
)
QUARANTINE_SCHEMA = schema_of("fetch_id bigint, run_id bigint, symbol string, reason string")


@dataclass
class LoadOutcome:
    """What one load appended and how it classified the universe."""

    rows: DataFrame
    classified: DataFrame
    report: DataFrame


def run_statement_load(
    universe: DataFrame,
    cells: DataFrame,
    store: TableStore,
    contract: StatementContract,
    mode: str = loading.INCREMENTAL,
    by: str = "position",
    groups: DataFrame | None = None,
) -> LoadOutcome:
    """Append the rows one statement load writes to ``store`` and report.

    The shuffled cell groups feed three branches of the plan (per-fetch facts,
    the newest fetch per ticker, the pivot of its cells); they are persisted
    for this one job, memory first and spilling to disk, and released once
    the classified rows are written. A lost executor's share is recomputed
    from lineage. A caller running several loads can pass ``groups`` it has
    persisted itself (see :func:`refresh_all`).
    """
    stored = store.read(contract.table)
    own = groups is None
    if own:
        groups = loading.newest_groups(cells, contract).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified = materialize(
            loading.plan_load(universe, cells, stored, contract, mode, groups=groups, by=by)
        )
    finally:
        if own:
            groups.unpersist()
    rows = loading.written_rows(classified, contract)
    store.append(rows, contract.table)
    return LoadOutcome(rows, classified, loading.load_report(classified))


def run_snapshot_load(
    universe: DataFrame, payloads: DataFrame, runs: DataFrame, store: TableStore
) -> LoadOutcome:
    """Append one row per (snapshot run, listed ticker) with a usable payload.

    Rows whose ticker and time are stored already aren't appended again, so a
    load that failed after its append can be rerun. All its rows are returned.
    """
    rows_with_keys = materialize(profiles.snapshot_rows_for_runs(universe, payloads, runs))
    rows = rows_with_keys.select(*EQUITY_COLUMNS)
    stored = store.read(EQUITY_TABLE).select(F.col("symbol").alias("_symbol"), F.col("last_updated").alias("_time"))
    known = F.col("symbol").eqNullSafe(F.col("_symbol")) & F.col("last_updated").eqNullSafe(F.col("_time"))
    store.append(rows.join(stored, known, "left_anti"), EQUITY_TABLE)
    report = profiles.snapshot_report(universe, payloads, runs, rows_with_keys)
    return LoadOutcome(rows, rows_with_keys, report)


def load_snapshot_now(
    universe: DataFrame, payloads: DataFrame, store: TableStore, run_ts: datetime | None = None
) -> LoadOutcome:
    """Snapshot load for one ad-hoc run with no load-run records: every listed
    ticker's newest payload, all stamped with one time read once on the
    driver (``current_timestamp()`` would differ between the plans of one run)."""
    stamp = run_ts or datetime.now()
    spark = payloads.sparkSession
    runs = spark.createDataFrame([(0, "equity_info", stamp, stamp, "complete")], LANDING_SCHEMAS["load_runs"])
    return run_snapshot_load(universe, payloads.withColumn("run_id", F.lit(0).cast("bigint")), runs, store)


def load_statement(
    spark: SparkSession,
    root: str,
    contract: StatementContract,
    mode: str = loading.INCREMENTAL,
    store: TableStore | None = None,
    by: str = "position",
) -> LoadOutcome:
    """Run one statement load over the landings in ``root``.

    Appends to ``store`` (a trial store over ``root`` when not given).
    """
    store = store or trial_store(spark, root, f"load-{contract.table}")
    universe = universe_of(read_constituents(spark, root))
    return run_statement_load(universe, read_cells(spark, root), store, contract, mode, by)


def load_balance_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Rows the incremental balance sheet load appends."""
    return load_statement(spark, root, BALANCE).rows


def load_balance_by_date(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`load_balance_sheet`, taking each payload's latest period
    rather than the one listed first."""
    return load_statement(spark, root, BALANCE, by="date").rows


def load_income_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Rows the incremental income statement load appends."""
    return load_statement(spark, root, INCOME).rows


def load_cashflow(spark: SparkSession, root: str) -> DataFrame:
    """Rows the incremental cash flow load appends."""
    return load_statement(spark, root, CASHFLOW).rows


def load_balance_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """As the incremental load, but tickers with no stored history are written too."""
    return load_statement(spark, root, BALANCE, loading.BOOTSTRAP).rows


def load_income_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Income load that also writes tickers with no stored history."""
    return load_statement(spark, root, INCOME, loading.BOOTSTRAP).rows


def load_cashflow_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Cash flow load that also writes tickers with no stored history."""
    return load_statement(spark, root, CASHFLOW, loading.BOOTSTRAP).rows


def load_balance_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every payload period after the mark, not only the first listed one."""
    return load_statement(spark, root, BALANCE, loading.BACKFILL).rows


def load_income_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Income load that appends every payload period after the mark."""
    return load_statement(spark, root, INCOME, loading.BACKFILL).rows


def load_cashflow_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Cash flow load that appends every payload period after the mark."""
    return load_statement(spark, root, CASHFLOW, loading.BACKFILL).rows


def load_equity_info(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Rows the snapshot load appends: every snapshot run's usable payloads."""
    store = store or trial_store(spark, root, "load-equity_info")
    universe = universe_of(read_constituents(spark, root))
    outcome = run_snapshot_load(
        universe, read_profiles(spark, root), read_load_runs(spark, root), store
    )
    return outcome.rows


def refresh_all(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Run the three statement loads and the snapshot load, each against its
    table as it was before the refresh, and report per dataset."""
    store = store or trial_store(spark, root, "refresh")
    universe = materialize(universe_of(read_constituents(spark, root)))
    cells = read_cells(spark, root)
    # One shuffle of the cells serves all three loads: each takes its
    # statement's slice of the persisted, fetch-partitioned groups.
    groups = cell_groups(newest_only(cells)).persist(StorageLevel.MEMORY_AND_DISK)
    reports = []
    try:
        for contract in STATEMENTS:
            mine = groups.where(F.col("statement") == contract.statement)
            out = run_statement_load(universe, cells, store, contract, groups=mine)
            reports.append(out.report.select(F.lit(contract.table).alias("dataset"), "*"))
    finally:
        groups.unpersist()
    snap = run_snapshot_load(universe, read_profiles(spark, root), read_load_runs(spark, root), store)
    listed = universe.agg(F.count(F.lit(1))).scalar()
    equity = snap.classified.agg(
        F.count(F.lit(1)).cast("bigint").alias("submissions"),
        F.lit(0).cast("bigint").alias("skipped"),
        (F.lit(listed) - F.count_distinct("requested")).cast("bigint").alias("missing"),
    ).select(F.lit(EQUITY_TABLE).alias("dataset"), "*")
    return union_all([*reports, equity])


def refresh_and_score(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The scheduled job: run all loads, then score every company on the
    refreshed tables, its score from before beside the new one.

    The store also receives each load's counts (``load_reports``) and the
    payloads that can't be loaded (``profile_quarantine``, each once). After a
    failure the job can be repeated: rows that are stored already aren't again.
    """
    store = store or trial_store(spark, root, "refresh-and-score")

    def scores() -> DataFrame:
        return scoring.altman_z_latest(*[store.read(t) for t in (BALANCE.table, INCOME.table, EQUITY_TABLE)])

    before = materialize(
        scores().select("symbol", F.col("alt_z").alias("previous_z"), F.col("altz_rank").alias("previous_rank")),
        "scores_before",
    )
    report = refresh_all(spark, root, store).withColumn("reported_at", F.current_timestamp().cast("timestamp_ntz"))
    store.append(report, "load_reports", REPORT_SCHEMA)
    aside = store.read("profile_quarantine", QUARANTINE_SCHEMA).select("fetch_id")
    bad = profiles.profile_quarantine(read_profiles(spark, root)).join(aside, "fetch_id", "left_anti")
    store.append(bad, "profile_quarantine", QUARANTINE_SCHEMA)
    return scores().join(before, "symbol", "left").orderBy(F.col("alt_z").desc())


def replay_statement_runs(
    spark: SparkSession,
    root: str,
    contract: StatementContract,
    store: TableStore | None = None,
) -> LoadOutcome:
    """Replay every load run of one statement in time order.

    The rows of all runs are decided in one plan (see
    :func:`fundlake.operators.loading.replay_plan`), materialized, and then
    appended run by run in time order, so the table after each append is the
    table the next run saw. The report has one row per run.
    """
    store = store or trial_store(spark, root, f"replay-{contract.table}")
    universe = universe_of(read_constituents(spark, root))
    runs = read_load_runs(spark, root).where(F.col("dataset") == contract.table)
    stored = store.read(contract.table)
    rows = materialize(
        loading.replay_plan(universe, read_cells(spark, root), stored, contract, runs),
        "replay", partition_by="run_id",
    )
    order = runs.select("run_id", "started_at").orderBy("started_at", "run_id")
    appended = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("submissions"))
    report = runs.select("run_id", "started_at").join(appended, "run_id", "left").select(
        "run_id", "started_at", F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions")
    )
    for r in order.select("run_id").toLocalIterator():
        store.append(rows.where(F.col("run_id") == r.run_id), contract.table)
    return LoadOutcome(rows, rows, report)


def replay_balance_runs(spark: SparkSession, root: str) -> DataFrame:
    """Rows each balance sheet load run appends when all runs are replayed in time order."""
    return replay_statement_runs(spark, root, BALANCE).rows


def replay_income_runs(spark: SparkSession, root: str) -> DataFrame:
    """Rows each income load run appends when all runs are replayed in time order."""
    return replay_statement_runs(spark, root, INCOME).rows


def replay_cashflow_runs(spark: SparkSession, root: str) -> DataFrame:
    """Rows each cash flow load run appends when all runs are replayed in time order."""
    return replay_statement_runs(spark, root, CASHFLOW).rows


def dedupe_history(store: TableStore, contract: StatementContract = BALANCE) -> DataFrame:
    """Rewrite a stored history without exact repeats, moving rows with no
    period to ``<table>_quarantine``. Returns the rewritten table.

    Rows that an earlier, failed attempt has set aside already aren't added again.
    """
    stored, aside = store.read(contract.table), f"{contract.table}_quarantine"
    undated = stored.where(F.col("last_updated").isNull())
    store.append(materialize(undated.exceptAll(store.read(aside, contract.schema))), aside, contract.schema)
    store.replace(stored.where(F.col("last_updated").isNotNull()).distinct(), contract.table)
    return store.read(contract.table)


def dedupe_balance_history(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The balance sheet history rewritten without exact repeats; undated rows set aside."""
    store = store or trial_store(spark, root, "dedupe-balance")
    return dedupe_history(store, BALANCE)


def upsert_restatements(
    cells: DataFrame, store: TableStore, contract: StatementContract = BALANCE
) -> DataFrame:
    """Merge the newest fetched values of every period into the stored history.

    Per (symbol, period) the row of the fetch with the greatest fetched_at,
    then fetch_id, replaces the stored rows; stored rows for keys no fetch
    holds stay (rows with no period included), repeats removed.
    """
    stored = store.read(contract.table)
    newest = newest_period_cells(cells.where(F.col("statement") == contract.statement))
    fetched = materialize(pivot_contract(newest, contract, ["symbol", "period"]).select(
        "symbol", F.col("period").alias("last_updated"), *contract.columns
    ), "fetched")
    untouched = stored.join(
        fetched.select("symbol", "last_updated"), ["symbol", "last_updated"], "left_anti"
    ).distinct()
    merged = fetched.unionByName(untouched)
    store.replace(merged, contract.table)
    return store.read(contract.table)


def upsert_balance_restatements(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The balance sheet history with every fetched period's newest values merged in."""
    store = store or trial_store(spark, root, "upsert-balance")
    return upsert_restatements(read_cells(spark, root), store, BALANCE)
