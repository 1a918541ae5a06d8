"""Score jobs over a data folder holding the stored tables.

Each function takes ``(spark, root)``, where ``root`` is the folder (or URI)
holding ``balance_sheet``, ``income_sheet``, ``cashflow`` and ``equity_info``,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.functions.columns import clean_symbol
from fundlake.operators import figures, risk, scoring, strength
from fundlake.operators.universe import universe
from fundlake.sources.landing import read_cells, read_constituents, read_load_runs, read_stored


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_stored(spark, root, "balance_sheet"),
        read_stored(spark, root, "income_sheet"),
        read_stored(spark, root, "equity_info"),
    )


def altman_z(spark: SparkSession, root: str) -> DataFrame:
    """Scores over every stored statement version and the newest snapshot, positive only."""
    return scoring.altman_z(*_inputs(spark, root))


def altman_z_unfiltered(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`altman_z` with NULL, zero and negative scores kept, NULLs first."""
    return scoring.altman_z(*_inputs(spark, root), positive_only=False)


def altman_z_latest(spark: SparkSession, root: str) -> DataFrame:
    """One positive score per company from its newest statements."""
    return scoring.altman_z_latest(*_inputs(spark, root))


def altman_z_ttm(spark: SparkSession, root: str) -> DataFrame:
    """One score per company with trailing four-quarter EBIT and revenue."""
    return scoring.altman_z_ttm(*_inputs(spark, root))


def score_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The five weighted terms (working capital, retained earnings, EBIT, market value, sales) behind each company's latest score."""
    return scoring.score_drivers(*_inputs(spark, root))


def sector_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Companies per (sector, zone) among the positive latest scores."""
    return scoring.sector_zone_counts(*_inputs(spark, root))


def top_scores_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """The five highest latest scores in each sector, ties by symbol."""
    return scoring.top_scores_by_sector(*_inputs(spark, root))


def sector_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of latest scores per sector."""
    return scoring.sector_score_quantiles(*_inputs(spark, root))


def altman_z_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each company's score at every snapshot time, from statements dated on or before it."""
    return scoring.altman_z_by_snapshot(*_inputs(spark, root))


def zone_changes(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose zone differs between the two newest snapshot times."""
    return scoring.zone_changes(*_inputs(spark, root))


def zone_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Companies that moved from each zone to each other, or stayed, between consecutive snapshots."""
    return strength.zone_transitions(*_inputs(spark, root))


def zone_returns(spark: SparkSession, root: str) -> DataFrame:
    """How market values moved up to the next snapshot, by zone: a test of the score."""
    return strength.zone_returns(*_inputs(spark, root))


def unscored_companies(spark: SparkSession, root: str) -> DataFrame:
    """Listed companies without a latest score, each with the reason and the missing inputs."""
    return strength.unscored_companies(universe(read_constituents(spark, root)), *_inputs(spark, root))


def restated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Latest scores beside those from the newest fetched values of the same periods."""
    return strength.restated_scores(read_cells(spark, root), *_inputs(spark, root))


def piotroski_f_score(spark: SparkSession, root: str) -> DataFrame:
    """Piotroski's nine signals of each company's newest quarter against the year before."""
    return strength.piotroski_f_score(read_cells(spark, root))


def point_in_time_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot run and listed company, the statement figures known when the run started."""
    listed = universe(read_constituents(spark, root))
    return strength.point_in_time_panel(listed, read_cells(spark, root), read_load_runs(spark, root))


def balance_versions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct balance-sheet value versions per ticker, each with its newest date."""
    return scoring.balance_versions(read_stored(spark, root, "balance_sheet"))


def income_versions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct income value versions per ticker, each with its newest date."""
    return scoring.income_versions(read_stored(spark, root, "income_sheet"))


def equity_versions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (shortname, marketcap) versions per ticker, each with its newest date."""
    return scoring.equity_versions(read_stored(spark, root, "equity_info"))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest snapshot run, all columns, repeats kept."""
    return scoring.latest_snapshot(read_stored(spark, root, "equity_info"))


def fitted_score(spark: SparkSession, root: str) -> DataFrame:
    """Each company's risk of a fall in market value, from weights fitted to the falls known at each snapshot."""
    return risk.fitted_scores(*_inputs(spark, root)).scores


def beneish_m_score(spark: SparkSession, root: str) -> DataFrame:
    """Beneish's test for managed earnings, for every company's newest quarter."""
    return figures.beneish_m_score(read_cells(spark, root))


def sector_results(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and net income of the index and its sectors per calendar quarter, with growth."""
    listed = read_constituents(spark, root).withColumn("symbol", clean_symbol("symbol"))
    return figures.sector_results(listed, read_stored(spark, root, "income_sheet"))
