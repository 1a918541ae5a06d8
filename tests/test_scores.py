"""Hand-computed scores: zones at their boundaries, NULL rules, the
many-to-many version pairing and the latest-statement variant."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE, EQUITY_SCHEMA, INCOME
from fundlake.operators import scoring

OLDER, NEWER = datetime(2023, 6, 30), datetime(2023, 9, 30)
RUN_1, RUN_2 = datetime(2023, 11, 1, 8), datetime(2023, 12, 1, 8)

# symbol: (working_capital, retained_earnings, total_assets, current_liabilities, ebit, total_revenue, marketcap)
CASES = {
    "SAFE": (20, 30, 100, 50, 10, 100, 200),
    "GRAY": (10, 10, 100, 50, 10, 80, 100),
    "DIST": (5, 5, 100, 50, 1, 40, 25),
    "LOW": (0, 0, 100, 50, 0, 180, 0),
    "HIGH": (0, 0, 100, 50, 0, 300, 0),
    "NEG": (-50, -50, 100, 50, -10, 10, 10),
    "ZERO": (0, 0, 100, 50, 0, 0, 0),
    "TA0": (20, 30, 0, 50, 10, 100, 200),
    "CL0": (20, 30, 100, 0, 10, 100, 200),
    "NUL": (20, None, 100, 50, 10, 100, 200),
}


def _balance_row(symbol, when, wc, re, ta, cl):
    values = dict.fromkeys(BALANCE.columns, 0.0)
    values.update(working_capital=wc, retained_earnings=re, total_assets=ta, current_liabilities=cl)
    return (symbol, when, *[None if values[c] is None else float(values[c]) for c in BALANCE.columns])


def _income_row(symbol, when, ebit, rev):
    values = dict.fromkeys(INCOME.columns, 0.0)
    values.update(ebit=ebit, total_revenue=rev)
    return (symbol, when, *[float(values[c]) for c in INCOME.columns])


def _equity_row(symbol, when, marketcap):
    row = dict.fromkeys([f.name for f in EQUITY_SCHEMA.fields])
    row.update(symbol=symbol, last_updated=when, marketcap=marketcap, shortname=f"{symbol} Inc", sector="Tech")
    return tuple(row[f.name] for f in EQUITY_SCHEMA.fields)


@pytest.fixture(scope="module")
def tables(spark):
    bal, inc, eq = [], [], []
    for s, (wc, re, ta, cl, ebit, rev, mc) in CASES.items():
        bal.append(_balance_row(s, NEWER, wc, re, ta, cl))
        inc.append(_income_row(s, NEWER, ebit, rev))
        eq.append(_equity_row(s, RUN_2, mc))
    # Only in an older snapshot run, so never scored.
    bal.append(_balance_row("OLD", NEWER, 20, 30, 100, 50))
    inc.append(_income_row("OLD", NEWER, 10, 100))
    eq.append(_equity_row("OLD", RUN_1, 200))
    # No income statement at all.
    bal.append(_balance_row("NOINC", NEWER, 20, 30, 100, 50))
    eq.append(_equity_row("NOINC", RUN_2, 200))
    # Two versions of each statement: four scores.
    bal += [_balance_row("FAN", OLDER, 0, 0, 100, 50), _balance_row("FAN", NEWER, 0, 0, 200, 50)]
    inc += [_income_row("FAN", OLDER, 0, 100), _income_row("FAN", NEWER, 0, 400)]
    eq.append(_equity_row("FAN", RUN_2, 0))
    # Two quarters with identical values: one version, one score.
    bal += [_balance_row("SAME", OLDER, 0, 0, 100, 50), _balance_row("SAME", NEWER, 0, 0, 100, 50)]
    inc += [_income_row("SAME", OLDER, 0, 120), _income_row("SAME", NEWER, 0, 120)]
    eq.append(_equity_row("SAME", RUN_2, 0))
    return (
        spark.createDataFrame(bal, BALANCE.schema),
        spark.createDataFrame(inc, INCOME.schema),
        spark.createDataFrame(eq, EQUITY_SCHEMA),
    )


EXPECTED = {
    "SAFE": (4.39, "Safe Zone"),
    "GRAY": (2.59, "Gray Zone"),
    "DIST": (0.863, "In Distress"),
    "LOW": (1.8, "In Distress"),
    "HIGH": (3.0, "Gray Zone"),
    "SAME": (1.2, "In Distress"),
}


def test_positive_scores(tables):
    rows = scoring.altman_z(*tables).collect()
    assert len(rows) == 10
    single = {r.symbol: (r.alt_z, r.altz_rank) for r in rows if r.symbol != "FAN"}
    assert set(single) == set(EXPECTED)
    for s, (z, zone) in EXPECTED.items():
        assert single[s][0] == pytest.approx(z, abs=1e-12)
        assert single[s][1] == zone
    fan = sorted((r.alt_z, r.altz_rank) for r in rows if r.symbol == "FAN")
    assert fan == [(0.5, "In Distress"), (1.0, "In Distress"), (2.0, "Gray Zone"), (4.0, "Safe Zone")]
    assert all(r.last_updated == RUN_2 for r in rows)


def test_sorted_highest_first(tables):
    scores = [r.alt_z for r in scoring.altman_z(*tables).collect()]
    assert scores == sorted(scores, reverse=True)


def test_unfiltered_keeps_nulls_first(tables):
    rows = scoring.altman_z(*tables, positive_only=False).collect()
    assert len(rows) == 15
    assert [r.alt_z for r in rows[:3]] == [None, None, None]
    assert {r.symbol for r in rows[:3]} == {"TA0", "CL0", "NUL"}
    assert all(r.altz_rank is None for r in rows[:3])
    by_symbol = {r.symbol: r for r in rows}
    assert by_symbol["NEG"].alt_z == pytest.approx(-1.41, abs=1e-12)
    assert by_symbol["ZERO"].alt_z == 0.0 and by_symbol["ZERO"].altz_rank == "In Distress"


def test_latest_scores_once_per_company(tables):
    rows = scoring.altman_z_latest(*tables).collect()
    assert len(rows) == 7
    assert {r.symbol: r.alt_z for r in rows}["FAN"] == pytest.approx(2.0)
    full = {(r.symbol, r.alt_z) for r in scoring.altman_z(*tables).collect()}
    assert {(r.symbol, r.alt_z) for r in rows} <= full


def test_nan_inputs_count_as_null(spark, tables):
    bal, inc, eq = tables
    nan_bal = bal.withColumn(
        "total_assets", F.when(F.col("symbol") == "SAFE", F.lit(float("nan"))).otherwise(F.col("total_assets"))
    )
    rows = {r.symbol: r for r in scoring.altman_z(nan_bal, inc, eq, positive_only=False).collect()}
    assert rows["SAFE"].alt_z is None and rows["SAFE"].altz_rank is None


def test_drivers_sum_to_score(tables):
    for r in scoring.score_drivers(*tables).collect():
        terms = [r.wc_term, r.re_term, r.ebit_term, r.mcap_term, r.sales_term]
        if r.alt_z is None:
            assert any(t is None for t in terms)
        else:
            assert sum(terms) == pytest.approx(r.alt_z)


def test_score_history_uses_statements_dated_before(spark, tables):
    bal, inc, eq = tables
    early = datetime(2023, 8, 1)
    eq2 = eq.unionByName(spark.createDataFrame([_equity_row("FAN", early, 0)], EQUITY_SCHEMA))
    rows = {(r.snapshot_at, r.symbol): r.alt_z for r in scoring.altman_z_by_snapshot(bal, inc, eq2).collect()}
    # At the early snapshot only the older quarter exists: 100 / 100.
    assert rows[(early, "FAN")] == pytest.approx(1.0)
    assert rows[(RUN_2, "FAN")] == pytest.approx(2.0)
