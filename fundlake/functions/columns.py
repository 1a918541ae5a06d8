"""Reusable column builders. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Altman-style weights of the five ratios a..e, as the score adds them.
Z_WEIGHTS = (1.2, 1.4, 3.3, 0.6, 1.0)
# Zone boundaries: at or below the first is distress, at or below the second gray.
DISTRESS_MAX = 1.8
GRAY_MAX = 3.0
IN_DISTRESS, GRAY_ZONE, SAFE_ZONE = "In Distress", "Gray Zone", "Safe Zone"


def clean_symbol(col: Column | str) -> Column:
    """Remove every newline from a scraped ticker. Nothing else changes:
    no trimming, and case and punctuation are part of the ticker."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit("\n"), F.lit(""))


def column_name(item: Column | str) -> Column:
    """Stored column name of a line-item label: lower-cased, spaces made '_'."""
    c = F.col(item) if isinstance(item, str) else item
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so it must not
    reach a comparison or an aggregate."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, NULL when either side is NULL or NaN or den is 0."""
    n = nan_to_null(F.col(num) if isinstance(num, str) else num).cast("double")
    d = nan_to_null(F.col(den) if isinstance(den, str) else den).cast("double")
    return F.when(d != 0, n / d)


def altman_ratios(
    working_capital: Column | str = "working_capital",
    retained_earnings: Column | str = "retained_earnings",
    ebit: Column | str = "ebit",
    marketcap: Column | str = "marketcap",
    total_revenue: Column | str = "total_revenue",
    total_assets: Column | str = "total_assets",
    current_liabilities: Column | str = "current_liabilities",
) -> dict[str, Column]:
    """The five ratios of the score.

    They follow the stored tables rather than Altman (1968): ``d`` divides by
    current (not total) liabilities, and ``c`` and ``e`` use one quarter's
    EBIT and revenue rather than a year's.
    """
    return {
        "a": safe_ratio(working_capital, total_assets),
        "b": safe_ratio(retained_earnings, total_assets),
        "c": safe_ratio(ebit, total_assets),
        "d": safe_ratio(marketcap, current_liabilities),
        "e": safe_ratio(total_revenue, total_assets),
    }


def weighted_terms(ratios: dict[str, Column]) -> list[Column]:
    """Each ratio times its weight, in score order a..e."""
    return [F.lit(w) * ratios[k] for w, k in zip(Z_WEIGHTS, "abcde")]


def weighted_score(terms: list[Column]) -> Column:
    """Sum of the weighted terms added left to right; NULL if any is NULL."""
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def z_score(**names: Column | str) -> Column:
    return weighted_score(weighted_terms(altman_ratios(**names)))


def score_zone(z: Column | str, low: float = DISTRESS_MAX, high: float = GRAY_MAX) -> Column:
    """Zone label. A score equal to ``low`` is in distress and one equal to
    ``high`` is gray; NULL (and NaN, made NULL first) has no zone."""
    c = nan_to_null(F.col(z) if isinstance(z, str) else z)
    return (
        F.when(c <= low, F.lit(IN_DISTRESS))
        .when(c <= high, F.lit(GRAY_ZONE))
        .when(c > high, F.lit(SAFE_ZONE))
    )


def month_number(ts: Column | str) -> Column:
    """year * 12 + month, for counting quarters between period ends."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c) * 12 + F.month(c)


def count_true(cond: Column) -> Column:
    """Rows where ``cond`` holds; 0 (not NULL) on empty input."""
    return F.count_if(cond).cast("bigint")
