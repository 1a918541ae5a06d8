"""Tests of financial strength over all companies: how zones move between
snapshots, whether they foretell market value, what restatements change, why
companies go unscored, Piotroski's nine signals, and a panel without hindsight.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE, CASHFLOW, INCOME, StatementContract
from fundlake.functions.columns import (
    altman_ratios,
    count_true,
    month_number,
    nan_to_null,
    safe_ratio,
    score_zone,
    weighted_score,
    weighted_terms,
)
from fundlake.operators import scoring
from fundlake.operators.cells import conformed, newest_period_cells, pivot_contract
from fundlake.operators.common import newest_per

#: Inputs of the Z-score by name, and those it divides by.
SCORE_INPUTS = tuple(sorted((*scoring.BALANCE_MEASURES, *scoring.INCOME_MEASURES, "marketcap")))
DENOMINATORS = ("current_liabilities", "total_assets")

#: Figures of the research panel, by statement.
PANEL = {
    "balance": (BALANCE, ("total_assets", "working_capital", "retained_earnings", "current_liabilities")),
    "income": (INCOME, ("total_revenue", "ebit", "net_income")),
    "cashflow": (CASHFLOW, ("operating_cash_flow", "free_cash_flow")),
}


def consecutive_times(equity: DataFrame) -> DataFrame:
    """``from_at, to_at`` for each pair of consecutive snapshot times. The
    window holds one row per snapshot run."""
    times = equity.where(F.col("last_updated").isNotNull()).select(F.col("last_updated").alias("from_at")).distinct()
    following = F.lead("from_at").over(Window.orderBy("from_at"))
    return times.withColumn("to_at", following).where(F.col("to_at").isNotNull())


def _zones(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    scored = scoring.scores_by_snapshot(balance, income, equity).where(F.col("altz_rank").isNotNull())
    return scored.select("symbol", F.col("snapshot_at").alias("from_at"), "altz_rank")


def zone_transitions(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """Companies by zone at one snapshot time and zone at the next, those that
    stayed included. Companies unscored at either time are left out."""
    w = Window.partitionBy("symbol").orderBy("from_at")
    moves = _zones(balance, income, equity).select(
        "from_at", F.lead("from_at").over(w).alias("to_at"),
        F.col("altz_rank").alias("from_rank"), F.lead("altz_rank").over(w).alias("to_rank"),
    )
    # A company's next scored snapshot counts only if no other lies between.
    counts = moves.join(consecutive_times(equity), ["from_at", "to_at"], "left_semi")
    return counts.groupBy("from_at", "to_at", "from_rank", "to_rank").agg(F.count(F.lit(1)).alias("companies"))


def value_changes(equity: DataFrame) -> DataFrame:
    """``symbol, from_at, to_at, change``: the change of each company's market
    value from one snapshot to the next. A value of 0 stands for an absent one;
    such a company is left out, as is one that the next snapshot lacks."""
    w = Window.partitionBy("symbol").orderBy("from_at")
    values = scoring.snapshot_rows(equity).select(
        "symbol", F.col("last_updated").alias("from_at"), F.col("marketcap").cast("double").alias("value")
    )
    values = values.select(
        "*", F.lead("from_at").over(w).alias("to_at"), F.lead("value").over(w).alias("next_value")
    ).where((F.col("value") != 0) & (F.col("next_value") != 0))
    moves = values.join(consecutive_times(equity), ["from_at", "to_at"], "left_semi")
    return moves.select("symbol", "from_at", "to_at", (F.col("next_value") / F.col("value") - 1).alias("change"))


def zone_returns(balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """Change of market value up to the next snapshot, by zone at the earlier one."""
    moves = value_changes(equity).join(_zones(balance, income, equity), ["symbol", "from_at"])
    return moves.groupBy("from_at", "to_at", "altz_rank").agg(
        F.count(F.lit(1)).alias("companies"), F.avg("change").alias("mean_change"),
        count_true(F.col("change") < 0).alias("losers"),
    )


def unscored_companies(universe: DataFrame, balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """Listed companies without a positive latest score, with the first reason
    that applies and, where the score is NULL, the inputs to blame."""
    found = F.lit(True)
    df = (
        universe
        .join(scoring.latest_market(equity).select("symbol", "marketcap", found.alias("_snapshot")), "symbol", "left")
        .join(scoring.newest_balance(balance).select("symbol", *scoring.BALANCE_MEASURES, found.alias("_balance")), "symbol", "left")
        .join(scoring.newest_income(income).select("symbol", *scoring.INCOME_MEASURES, found.alias("_income")), "symbol", "left")
    )
    df = df.withColumn("z", weighted_score(weighted_terms(altman_ratios())))
    z = F.col("z")
    reason = (
        F.when(F.col("_snapshot").isNull(), "no_snapshot")
        .when(F.col("_balance").isNull(), "no_balance")
        .when(F.col("_income").isNull(), "no_income")
        .when(z.isNull(), "missing_input")
        .when(z <= 0, "not_positive")
    )

    def unusable(name: str) -> Column:
        value = nan_to_null(F.col(name).cast("double"))
        return value.isNull() | (value == 0) if name in DENOMINATORS else value.isNull()

    blamed = F.array_compact(F.array(*[F.when(unusable(c), F.lit(c)) for c in SCORE_INPUTS]))
    df = df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return df.select(
        "symbol", "reason",
        F.when(F.col("reason") == "missing_input", blamed).otherwise(F.array().cast("array<string>")).alias("missing_inputs"),
        F.when(F.col("reason") == "not_positive", z).alias("alt_z"),
    )


def newest_conformed(
    cells: DataFrame, contract: StatementContract, columns: tuple[str, ...], wanted: DataFrame | None = None
) -> DataFrame:
    """Per (symbol, period), the given columns of the fetch with the greatest
    fetched_at, then fetch_id, among those that hold the period."""
    newest = newest_period_cells(cells.where(F.col("statement") == contract.statement), wanted)
    rows = pivot_contract(newest, replace(contract, columns=columns), ["symbol", "period"])
    return rows.withColumnRenamed("period", "last_updated")


def restated_scores(cells: DataFrame, balance: DataFrame, income: DataFrame, equity: DataFrame) -> DataFrame:
    """Each company's latest score beside the one that the newest fetched
    values of the same periods give.

    Fetched zeros and NULLs replace stored numbers too. A statement that was
    never fetched for its period keeps its stored values.
    """
    df = scoring.latest_market(equity).select("symbol", "marketcap")
    restated = {}
    for name, contract, stored, measures in (
        ("balance", BALANCE, scoring.newest_balance(balance), scoring.BALANCE_MEASURES),
        ("income", INCOME, scoring.newest_income(income), scoring.INCOME_MEASURES),
    ):
        period, new = f"{name}_period", f"_{name}"
        scored = stored.select("symbol", F.col("last_updated").alias("period"))
        fetched = newest_conformed(cells, contract, measures, scored).select(
            "symbol", F.col("last_updated").alias(period), F.struct(*measures).alias(new)
        )
        df = df.join(stored.select("symbol", F.col("last_updated").alias(period), *measures), "symbol")
        df = df.join(fetched, ["symbol", period], "left")
        restated |= {m: F.when(F.col(new).isNotNull(), F.col(new)[m]).otherwise(F.col(m)) for m in measures}
    scored = df.select(
        "symbol", "balance_period", "income_period",
        weighted_score(weighted_terms(altman_ratios())).alias("stored_z"),
        weighted_score(weighted_terms(altman_ratios(**restated))).alias("restated_z"),
    )
    ranked = scored.withColumn("stored_rank", score_zone("stored_z")).withColumn("restated_rank", score_zone("restated_z"))
    return ranked.select(
        "symbol", "balance_period", "income_period", "stored_z", "stored_rank", "restated_z", "restated_rank",
        (~F.col("stored_rank").eqNullSafe(F.col("restated_rank"))).alias("zone_changed"),
    )


def piotroski_f_score(cells: DataFrame) -> DataFrame:
    """Piotroski's nine signals of each company's newest quarter that all three
    statements hold, against the same calendar month a year earlier.

    A signal is NULL where it needs a NULL value, a zero denominator or a
    missing earlier quarter; the score, the number of true signals, is NULL if
    any signal is. Quarterly figures count as they are.
    """
    balance = ("total_assets", "long_term_debt", "working_capital", "current_liabilities", "ordinary_shares_number")
    income = ("net_income", "gross_profit", "total_revenue")
    keys = ["symbol", "last_updated"]
    both = newest_conformed(cells, BALANCE, balance).join(newest_conformed(cells, INCOME, income), keys)
    cash = newest_conformed(cells, CASHFLOW, ("operating_cash_flow",)).withColumn("_cash", F.lit(True))
    # The window holds a company's quarters; the frame, those of one month.
    month = Window.partitionBy("symbol").orderBy("_month").rangeBetween(-12, -12)
    df = both.join(cash, keys, "left").withColumn("_month", month_number("last_updated"))
    df = df.withColumn("ago", F.max(F.struct("last_updated", *balance, *income)).over(month))
    df = newest_per(df.where(F.col("_cash")), ["symbol"], [F.col("last_updated").desc()])

    def ratio(top: str, bottom: str) -> tuple[Column, Column]:
        return safe_ratio(top, bottom), safe_ratio(F.col("ago")[top], F.col("ago")[bottom])

    roa, roa_ago = ratio("net_income", "total_assets")
    leverage, leverage_ago = ratio("long_term_debt", "total_assets")
    liquidity, liquidity_ago = ratio("working_capital", "current_liabilities")
    margin, margin_ago = ratio("gross_profit", "total_revenue")
    turnover, turnover_ago = ratio("total_revenue", "total_assets")
    signals = {
        "roa_positive": roa > 0,
        "cash_positive": F.col("operating_cash_flow") > 0,
        "cash_above_income": F.col("operating_cash_flow") > F.col("net_income"),
        "roa_up": roa > roa_ago,
        "leverage_down": leverage < leverage_ago,
        "liquidity_up": liquidity > liquidity_ago,
        "not_diluted": F.col("ordinary_shares_number") <= F.col("ago.ordinary_shares_number"),
        "margin_up": margin > margin_ago,
        "turnover_up": turnover > turnover_ago,
    }
    out = df.select(
        "symbol", F.col("last_updated").alias("period"), F.col("ago.last_updated").alias("year_ago"),
        *[s.alias(name) for name, s in signals.items()],
    )
    total = sum((F.col(name).cast("int") for name in signals), F.lit(0))
    return out.withColumn("f_score", total)


def point_in_time_panel(universe: DataFrame, cells: DataFrame, runs: DataFrame) -> DataFrame:
    """Per snapshot run and listed company, the newest statement figures that
    had landed when the run started; NULL where nothing was known.

    Each fetched period is first assigned to the earliest run that knew it, and
    only the best of each (company, run) is kept, aggregated before the
    shuffle. The window that carries them forward then holds a row per run,
    however often a company was fetched.
    """
    snapshots = runs.where(F.col("dataset") == "equity_info")
    listed = snapshots.agg(F.array_sort(F.collect_list(F.struct("started_at", "run_id"))).alias("r")).scalar()
    grid = universe.select("symbol", F.explode(listed).alias("r")).select(
        F.col("r.run_id").alias("run_id"), F.col("r.started_at").alias("as_of"), "symbol"
    )
    landed = cells.groupBy("fetch_id").agg(F.min("landed_at").alias("known_at"))
    times = snapshots.agg(F.collect_list("started_at").alias("t")).scalar()
    so_far = Window.partitionBy("symbol").orderBy("as_of")
    for name, (contract, columns) in PANEL.items():
        rows = conformed(cells, replace(contract, columns=columns)).where(F.col("last_updated").isNotNull())
        first_run = F.array_min(F.filter("_times", lambda t: t >= F.col("known_at")))
        best = rows.join(landed, "fetch_id").withColumn("_times", times).select(
            "symbol", first_run.alias("as_of"), F.struct("last_updated", "fetched_at", "fetch_id", *columns).alias("row")
        ).groupBy("symbol", "as_of").agg(F.max("row").alias(name))
        grid = grid.join(best, ["symbol", "as_of"], "left")
    known = grid.select("run_id", "as_of", "symbol", *[F.max(n).over(so_far).alias(n) for n in PANEL])
    figures = []
    for name, (_, columns) in PANEL.items():
        figures += [F.col(name)["last_updated"].alias(f"{name}_period"), *[F.col(name)[c].alias(c) for c in columns]]
    return known.select("run_id", "as_of", "symbol", *figures)
