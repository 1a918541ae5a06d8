"""Jobs over the landed inputs: universe, statement cells and profiles.

Each function takes ``(spark, root)``, where ``root`` is the folder (or URI)
holding the landing tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.contracts import BALANCE, CASHFLOW, INCOME
from fundlake.operators import cells as cell_ops
from fundlake.operators import profiles as profile_ops
from fundlake.operators import runs as run_ops
from fundlake.operators import universe as universe_ops
from fundlake.sources.landing import read_cells, read_constituents, read_load_runs, read_profiles


def clean_universe(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned ticker with the number of raw records behind it."""
    return universe_ops.clean_universe(read_constituents(spark, root))


def universe_audit(spark: SparkSession, root: str) -> DataFrame:
    """One-row audit of the raw constituent records."""
    return universe_ops.universe_audit(read_constituents(spark, root))


def normalized_cells(spark: SparkSession, root: str) -> DataFrame:
    """Validated long cells: named columns, repeats removed, NaN made NULL, collisions left out."""
    return cell_ops.normalized_cells(read_cells(spark, root))


def cell_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Empty payloads and label collisions that no load can use."""
    return cell_ops.cell_quarantine(read_cells(spark, root))


def transpose_statements(spark: SparkSession, root: str) -> DataFrame:
    """One row per fetched period with a map of all its cells."""
    return cell_ops.transpose_statements(read_cells(spark, root))


def _conformed(spark: SparkSession, root: str, contract) -> DataFrame:
    df = cell_ops.conformed(read_cells(spark, root), contract)
    return df.drop("fetched_at")


def conformed_balance(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched balance-sheet period conformed to the stored contract."""
    return _conformed(spark, root, BALANCE)


def conformed_income(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched income-statement period conformed to the stored contract."""
    return _conformed(spark, root, INCOME)


def conformed_cashflow(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched cash-flow period conformed to the stored contract."""
    return _conformed(spark, root, CASHFLOW)


def newest_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The fetch each (statement, ticker) load would use, and whether it is usable."""
    return cell_ops.newest_payloads(read_cells(spark, root))


def fetch_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch, the period listed first against the newest, and whether listed newest first."""
    return cell_ops.fetch_periods(read_cells(spark, root))


def line_item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Line items per statement kind: fetches, spellings, and whether a contract keeps them."""
    return cell_ops.line_item_catalog(read_cells(spark, root))


def contract_audit(spark: SparkSession, root: str) -> DataFrame:
    """Absent, NULL and zero values of every contract column over all fetched periods."""
    return cell_ops.contract_audit(read_cells(spark, root))


def flatten_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every leaf of every loadable profile payload as (key path, value) rows."""
    return profile_ops.flatten_profiles(read_profiles(spark, root))


def profile_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Profile landings that are not JSON objects or have keys colliding ignoring case."""
    return profile_ops.profile_quarantine(read_profiles(spark, root))


def first_profile_per_run(spark: SparkSession, root: str) -> DataFrame:
    """The payload each (run, ticker) snapshot would use, with the number of payloads."""
    return profile_ops.first_profile_per_run(read_profiles(spark, root))


def profile_contract_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot field: payloads where it is absent, NULL, or spelled in an unusual case."""
    return profile_ops.profile_contract_audit(read_profiles(spark, root))


def snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot run: rows the snapshot load writes, payloads quarantined,
    and listed tickers left out (computed without writing)."""
    universe = universe_ops.universe(read_constituents(spark, root))
    payloads = read_profiles(spark, root)
    runs = read_load_runs(spark, root)
    written = profile_ops.snapshot_rows_for_runs(universe, payloads, runs)
    return profile_ops.snapshot_report(universe, payloads, runs, written)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per load run: fetches, tickers, empty payloads, late landings and rows landed."""
    return run_ops.run_summary(read_load_runs(spark, root), read_cells(spark, root), read_profiles(spark, root))


def late_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Fetches landed more than a day after their run ended, for reprocessing."""
    return run_ops.late_fetches(read_load_runs(spark, root), read_cells(spark, root), read_profiles(spark, root))


def approx_ticker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tickers fetched per run (HyperLogLog, within 5%)."""
    return run_ops.approx_ticker_counts(read_cells(spark, root), read_profiles(spark, root))


def fetch_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of reporting lag per statement kind."""
    return run_ops.fetch_lag_quantiles(read_cells(spark, root))
