"""Altman-style Z-score over the stored histories.

Two readings of "the company's statements" are offered:

* :func:`altman_z` scores every distinct *value version* of a company's
  balance sheet against every version of its income statement and its newest
  market snapshot. A company with m balance versions and n income versions
  gets m*n scores. This is the long-standing behaviour of the score job.
* :func:`altman_z_latest` scores each company once, from its newest balance
  and income rows. This is the reading to recommend.

The formula follows the stored tables rather than Altman (1968): ratio d uses
current liabilities, and c and e use one quarter's EBIT and revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import (
    altman_ratios,
    score_zone,
    weighted_score,
    weighted_terms,
)
from fundlake.operators.common import desc_nulls_last, newest_per, table_max

BALANCE_MEASURES = ("working_capital", "total_assets", "retained_earnings", "current_liabilities")
INCOME_MEASURES = ("ebit", "total_revenue")
MARKET_FIELDS = ("shortname", "marketcap")
# Several rows of one company at one snapshot time: greatest marketcap wins, then shortname.
SNAPSHOT_TIE_BREAK = ("marketcap", "shortname")
SCORE_COLUMNS = ("symbol", "shortname", "alt_z", "altz_rank", "last_updated")


def value_versions(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """One row per distinct (symbol, *measures), NULLs equal, with the newest
    ``last_updated`` of the group (NULL when all are NULL)."""
    return df.groupBy("symbol", *measures).agg(F.max("last_updated").alias("last_updated"))


def balance_versions(balance: DataFrame) -> DataFrame:
    return value_versions(balance, BALANCE_MEASURES)


def income_versions(income: DataFrame) -> DataFrame:
    return value_versions(income, INCOME_MEASURES)


def equity_versions(equity: DataFrame) -> DataFrame:
    return value_versions(equity, MARKET_FIELDS)


def latest_snapshot(equity: DataFrame) -> DataFrame:
    """Rows at the table-wide newest snapshot time; repeats kept."""
    return equity.where(F.col("last_updated") == table_max(equity, "last_updated"))


def market_versions(equity: DataFrame) -> DataFrame:
    """Distinct (symbol, shortname, marketcap) present in the newest run.

    A group's newest time equals the table's newest exactly when the group
    has a row at that time, so filtering before grouping is the same as
    filtering the grouped maxima, and it lets the filter reach the scan.
    """
    snap = latest_snapshot(equity)
    return snap.groupBy("symbol", *MARKET_FIELDS).agg(F.max("last_updated").alias("last_updated"))


def _score(df: DataFrame) -> DataFrame:
    z = weighted_score(weighted_terms(altman_ratios()))
    return df.withColumn("alt_z", z).withColumn("altz_rank", score_zone("alt_z"))


def score_versions(balance: DataFrame, income: DataFrame, market: DataFrame) -> DataFrame:
    """The score of each combination of a company's given versions."""
    return _score(balance.join(income, "symbol").join(market, "symbol")).select(*SCORE_COLUMNS)


def altman_z(
    balance: DataFrame, income: DataFrame, equity: DataFrame, positive_only: bool = True
) -> DataFrame:
    """Score every (balance version, income version, market version) of each
    company, label the zone, and sort by score, highest first.

    With ``positive_only`` (the default) NULL, zero and negative scores are
    dropped; without it they are kept and NULL scores sort first.
    """
    bal = balance.select("symbol", *BALANCE_MEASURES).distinct()
    inc = income.select("symbol", *INCOME_MEASURES).distinct()
    scored = score_versions(bal, inc, market_versions(equity))
    if positive_only:
        return scored.where(F.col("alt_z") > 0).orderBy(F.col("alt_z").desc())
    return scored.orderBy(F.col("alt_z").desc_nulls_first())


def newest_balance(balance: DataFrame) -> DataFrame:
    """Each company's row with the greatest non-null period; ties go to the
    greatest measures, NULLs lowest."""
    dated = balance.where(F.col("last_updated").isNotNull())
    return newest_per(dated, ["symbol"], desc_nulls_last("last_updated", *BALANCE_MEASURES))


def newest_income(income: DataFrame) -> DataFrame:
    dated = income.where(F.col("last_updated").isNotNull())
    return newest_per(dated, ["symbol"], desc_nulls_last("last_updated", *INCOME_MEASURES))


def newest_cashflow(cashflow: DataFrame) -> DataFrame:
    dated = cashflow.where(F.col("last_updated").isNotNull())
    return newest_per(
        dated, ["symbol"], desc_nulls_last("last_updated", "operating_cash_flow", "free_cash_flow")
    )


def snapshot_rows(equity: DataFrame) -> DataFrame:
    """One equity row per (symbol, snapshot time): greatest marketcap, then shortname."""
    dated = equity.where(F.col("last_updated").isNotNull())
    return newest_per(dated, ["symbol", "last_updated"], desc_nulls_last(*SNAPSHOT_TIE_BREAK))


def newest_per_symbol_snapshot(equity: DataFrame) -> DataFrame:
    """Each company's own newest snapshot row (greatest marketcap, then
    shortname, on ties), whether or not the newest run held it."""
    dated = equity.where(F.col("last_updated").isNotNull())
    return newest_per(dated, ["symbol"], desc_nulls_last("last_updated", *SNAPSHOT_TIE_BREAK))


def latest_market(equity: DataFrame) -> DataFrame:
    """Each company's row in the newest snapshot run."""
    snap = latest_snapshot(equity)
    return newest_per(snap, ["symbol"], desc_nulls_last(*SNAPSHOT_TIE_BREAK))


def latest_inputs(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """One row per company holding its newest balance and income rows and
    its row in the newest snapshot; companies lacking any of them drop out."""
    bal = newest_balance(balance).select("symbol", *BALANCE_MEASURES)
    inc = newest_income(income).select("symbol", *INCOME_MEASURES)
    cur = latest_market(equity).select("symbol", "shortname", "marketcap", "sector", "last_updated")
    return bal.join(inc, "symbol").join(cur, "symbol")


def latest_scores(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """Unfiltered, unsorted latest scores with the snapshot's sector."""
    return _score(latest_inputs(balance, income, equity)).select(*SCORE_COLUMNS, "sector")


def altman_z_latest(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """One score per company, positive scores only, highest first."""
    scores = latest_scores(balance, income, equity).where(F.col("alt_z") > 0)
    return scores.select(*SCORE_COLUMNS).orderBy(F.col("alt_z").desc())


def score_drivers(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """The five weighted terms behind each company's latest score."""
    terms = weighted_terms(altman_ratios())
    names = ("wc_term", "re_term", "ebit_term", "mcap_term", "sales_term")
    df = latest_inputs(balance, income, equity)
    return df.select(
        "symbol",
        *[t.alias(n) for t, n in zip(terms, names)],
        weighted_score(terms).alias("alt_z"),
    )


def sector_zone_counts(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    scores = latest_scores(balance, income, equity).where(F.col("alt_z") > 0)
    return scores.groupBy("sector", "altz_rank").agg(F.count(F.lit(1)).alias("companies"))


def top_scores_by_sector(
    balance: DataFrame, income: DataFrame, equity: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` highest latest scores in each sector; ties by symbol."""
    scores = latest_scores(balance, income, equity).where(F.col("alt_z") > 0)
    w = Window.partitionBy("sector").orderBy(F.col("alt_z").desc(), F.col("symbol").asc())
    ranked = scores.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("sector", "position", "symbol", "shortname", "alt_z")


def sector_score_quantiles(
    balance: DataFrame, income: DataFrame, equity: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of latest scores per sector.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so no sector's scores are gathered in one place; with
    the default accuracy the rank error is at most n/10000.
    """
    scores = latest_scores(balance, income, equity).where(F.col("alt_z").isNotNull())
    q = F.percentile_approx("alt_z", [0.1, 0.5, 0.9], accuracy)
    agg = scores.groupBy("sector").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "sector", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def scores_by_snapshot(
    balance: DataFrame, income: DataFrame, equity: DataFrame, times: DataFrame | None = None
) -> DataFrame:
    """Each company's score at every snapshot time (or only at ``times``,
    a frame of ``snapshot_at``), from the newest statements dated on or
    before that time. No positive filter."""
    snaps = snapshot_rows(equity).select(
        "symbol", F.col("last_updated").alias("snapshot_at"), "shortname", "marketcap"
    )
    if times is not None:
        snaps = snaps.join(times, "snapshot_at", "left_semi")
    keys = snaps.select("symbol", "snapshot_at")
    bal = _as_of_rows(keys, balance, BALANCE_MEASURES)
    inc = _as_of_rows(keys, income, INCOME_MEASURES)
    joined = snaps.join(bal, ["symbol", "snapshot_at"]).join(inc, ["symbol", "snapshot_at"])
    return _score(joined)


def _as_of_rows(keys: DataFrame, rows: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """For each (symbol, snapshot_at) of ``keys``, the measures of the newest
    row of ``rows`` dated on or before snapshot_at; keys with no such row
    drop out.

    Rows are first cut to one per (symbol, period), so the per-company window
    afterwards holds at most one row per period plus one per snapshot, however
    many raw rows a company has. The window then carries the newest period
    forward to each snapshot time: a linear as-of join that never pairs every
    snapshot with every period.
    """
    dated = rows.where(F.col("last_updated").isNotNull())
    per_period = newest_per(dated, ["symbol", "last_updated"], desc_nulls_last(*measures))
    payload = F.struct(F.lit(True).alias("_found"), *[F.col(m) for m in measures])
    events = per_period.select(
        "symbol", F.col("last_updated").alias("t"), F.lit(0).alias("kind"), payload.alias("v")
    ).unionByName(
        keys.select(
            "symbol", F.col("snapshot_at").alias("t"), F.lit(1).alias("kind"),
            F.lit(None).cast(_struct_type(rows, measures)).alias("v"),
        )
    )
    w = Window.partitionBy("symbol").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    filled = events.withColumn("_v", F.last("v", ignorenulls=True).over(w))
    return filled.where((F.col("kind") == 1) & F.col("_v._found").isNotNull()).select(
        "symbol", F.col("t").alias("snapshot_at"), *[F.col(f"_v.{m}").alias(m) for m in measures]
    )


def _struct_type(rows: DataFrame, measures: tuple[str, ...]) -> str:
    types = dict(rows.dtypes)
    return "struct<_found:boolean," + ",".join(f"{m}:{types[m]}" for m in measures) + ">"


def altman_z_by_snapshot(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    s = scores_by_snapshot(balance, income, equity)
    return s.select("snapshot_at", "symbol", "alt_z", "altz_rank")


def two_newest_times(equity: DataFrame) -> tuple:
    """Scalar subqueries for the greatest and second greatest snapshot times."""
    t2 = table_max(equity, "last_updated")
    t1 = equity.where(F.col("last_updated") < t2).agg(F.max("last_updated")).scalar()
    return t1, t2


def zone_changes(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """Companies whose zone differs between the two newest snapshot times."""
    t1, t2 = two_newest_times(equity)
    times = equity.where((F.col("last_updated") == t1) | (F.col("last_updated") == t2)).select(
        F.col("last_updated").alias("snapshot_at")
    ).distinct()
    s = scores_by_snapshot(balance, income, equity, times).where(F.col("altz_rank").isNotNull())
    prev = s.where(F.col("snapshot_at") == t1).select(
        "symbol", F.col("altz_rank").alias("previous_rank"), F.col("alt_z").alias("previous_z")
    )
    cur = s.where(F.col("snapshot_at") == t2).select(
        "symbol", F.col("altz_rank").alias("current_rank"), F.col("alt_z").alias("current_z")
    )
    out = prev.join(cur, "symbol").where(F.col("previous_rank") != F.col("current_rank"))
    return out.select("symbol", "previous_rank", "previous_z", "current_rank", "current_z")


def altman_z_ttm(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """One score per company using trailing four-quarter EBIT and revenue.

    Ratios c and e take the sums over the four quarters ending at the
    company's newest period with a full trailing year (see
    :func:`fundlake.operators.history.ttm_income`) instead of one quarter;
    the balance sheet and market value are the newest, as in
    :func:`altman_z_latest`. No positive filter; highest first, NULLs last.
    """
    from fundlake.operators.history import ttm_income

    ttm = newest_per(ttm_income(income), ["symbol"], [F.col("last_updated").desc()]).select(
        "symbol", F.col("last_updated").alias("ttm_period"),
        F.col("ttm_ebit").alias("ebit"), F.col("ttm_revenue").alias("total_revenue"),
    )
    bal = newest_balance(balance).select("symbol", *BALANCE_MEASURES)
    cur = latest_market(equity).select("symbol", "shortname", "marketcap", "last_updated")
    scored = _score(bal.join(ttm, "symbol").join(cur, "symbol"))
    return scored.select("symbol", "shortname", "alt_z", "altz_rank", "ttm_period", "last_updated").orderBy(
        F.col("alt_z").desc_nulls_last()
    )
