"""Questions about reported figures: are they plausible, do they look managed,
and what do they add up to?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE, CASHFLOW, INCOME
from fundlake.functions.columns import month_number, safe_ratio
from fundlake.operators.cells import newest_period_cells, normalized_cells
from fundlake.operators.common import deal, desc_nulls_last, newest_per, partitions_for


def median(values: Column | str) -> Column:
    """The middle of an array; of an even number, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def value_outliers(cells: DataFrame, periods: int = 5, spreads: float = 20) -> DataFrame:
    """Newest fetched figures that lie further from what their company usually
    reports for the line item than ``spreads`` times the usual distance.

    Usual means the median over the company's periods, of which there must be at
    least ``periods``. A median isn't moved by the errors that are looked for. Each
    item is first cut to one figure a period, so a group holds a company's quarters.
    """
    item = ("statement", "symbol", "column_name")
    finite = F.col("value").isNotNull() & (F.abs("value") < float("inf"))
    figures = normalized_cells(cells).where(finite & F.col("period").isNotNull())
    figures = deal(figures, *item, partitions=partitions_for(cells))
    newest = figures.groupBy(*item, "period").agg(F.max(F.struct("fetched_at", "fetch_id", "value")).alias("newest"))
    usual = newest.groupBy(*item).agg(F.collect_list(F.struct("period", "newest.value")).alias("figures"))
    usual = usual.where(F.size("figures") >= periods).withColumn("usual", median(F.col("figures.value")))
    usual = usual.withColumn("spread", median(F.transform("figures.value", lambda v: F.abs(v - F.col("usual")))))
    far = F.filter("figures", lambda f: F.abs(f["value"] - F.col("usual")) > spreads * F.col("spread"))
    return usual.select(*item, "usual", "spread", F.inline(far)).select(
        "statement", "symbol", "period", "column_name", "value", "usual", "spread"
    )


def newest_items(cells: DataFrame, statement: str, columns: tuple[str, ...]) -> DataFrame:
    """Per (symbol, period) of a statement, the given line items (stored or not)
    of the newest fetch with items for that period; NULL where it lacks them."""
    groups = newest_period_cells(cells.where(F.col("statement") == statement))
    return groups.groupBy("symbol", "period").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns]
    )


def beneish_m_score(cells: DataFrame) -> DataFrame:
    """Beneish's five-variable test for managed earnings: each company's newest
    quarter that all three statements hold, against the same month a year before.

    Receivables, margins, soft assets, sales and depreciation that move in the
    telling direction raise the score; above -2.22 a company is suspect. A NULL
    input or a zero denominator gives NULL.
    """
    inputs = (
        (BALANCE, ("receivables", "working_capital", "current_liabilities", "net_ppe", "total_assets")),
        (INCOME, ("total_revenue", "gross_profit")),
        (CASHFLOW, ("depreciation",)),
    )
    tables = [newest_items(cells, contract.statement, columns) for contract, columns in inputs]
    shared = reduce(lambda a, b: a.join(b, ["symbol", "period"]), tables)
    ratios = shared.select(
        "symbol", "period", "total_revenue",
        safe_ratio("receivables", "total_revenue").alias("receivables"),
        safe_ratio("gross_profit", "total_revenue").alias("margin"),
        (1 - safe_ratio(F.col("working_capital") + F.col("current_liabilities") + F.col("net_ppe"), "total_assets")).alias("soft"),
        safe_ratio("depreciation", F.col("depreciation") + F.col("net_ppe")).alias("depreciation"),
    ).withColumn("_month", month_number("period"))
    month = Window.partitionBy("symbol").orderBy("_month").rangeBetween(-12, -12)
    names = ("period", "total_revenue", "receivables", "margin", "soft", "depreciation")
    paired = ratios.withColumn("ago", F.max(F.struct(*names)).over(month))
    newest = newest_per(paired, ["symbol"], [F.col("period").desc()])
    indices = {
        "dsri": safe_ratio("receivables", "ago.receivables"),
        "gmi": safe_ratio("ago.margin", "margin"),
        "aqi": safe_ratio("soft", "ago.soft"),
        "sgi": safe_ratio("total_revenue", "ago.total_revenue"),
        "depi": safe_ratio("ago.depreciation", "depreciation"),
    }
    weights = {"dsri": 0.823, "gmi": 0.906, "aqi": 0.593, "sgi": 0.717, "depi": 0.107}
    score = reduce(lambda total, name: total + weights[name] * F.col(name), weights, F.lit(-6.065))
    return newest.select(
        "symbol", "period", F.col("ago.period").alias("year_ago"), *[v.alias(k) for k, v in indices.items()]
    ).withColumn("m_score", score).withColumn("suspect", F.col("m_score") > -2.22)


def sector_results(constituents: DataFrame, income: DataFrame) -> DataFrame:
    """Revenue and net income of the whole index and of each sector per calendar
    quarter, with the growth of revenue over the same companies a year before.

    A company's stored row counts if it holds both figures; 0 stands for an absent
    one. ``constituents`` needs clean tickers.
    """
    sectors = constituents.groupBy("symbol").agg(F.min("sector").alias("sector"))
    dated = income.where(F.col("last_updated").isNotNull())
    rows = newest_per(dated, ["symbol", "last_updated"], desc_nulls_last("total_revenue", "ebit", "net_income"))
    for c in ("total_revenue", "net_income"):
        rows = rows.where(~F.isnan(c) & (F.col(c) != 0))
    rows = rows.withColumn("quarter", F.trunc("last_updated", "quarter"))
    rows = newest_per(rows, ["symbol", "quarter"], [F.col("last_updated").desc()]).join(sectors, "symbol")
    year = Window.partitionBy("symbol").orderBy(month_number("quarter")).rangeBetween(-12, -12)
    rows = rows.withColumn("before", F.max("total_revenue").over(year))
    now = F.sum(F.when(F.col("before").isNotNull(), F.col("total_revenue")))
    sums = [
        F.count("*").alias("companies"), F.sum("total_revenue").alias("total_revenue"), F.sum("net_income").alias("net_income"),
        F.count("before").alias("matched"), (safe_ratio(now, F.sum("before")) - 1).alias("revenue_growth"),
    ]
    index = rows.groupBy("quarter").agg(*sums).select(F.lit("index").alias("scope"), F.lit(None).cast("string").alias("sector"), "*")
    return rows.groupBy("sector", "quarter").agg(*sums).select(F.lit("sector").alias("scope"), "*").unionByName(index)
