"""Strength tests against their reference SQL, and the laws that tie them to the score jobs."""

from datetime import datetime

import pytest
from comparison import data, diff_rows, duck_connection
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE, EQUITY_SCHEMA, INCOME, LANDING_SCHEMAS
from fundlake.operators import strength
from fundlake.plans import scores, strength_sql

NAMES = ("zone_transitions", "zone_returns", "unscored_companies", "restated_scores", "piotroski_f_score", "point_in_time_panel")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, name):
    got = [tuple(r) for r in getattr(scores, name)(spark, data(folder)).collect()]
    want = duck_connection(data(folder)).execute(getattr(strength_sql, f"{name.upper()}_SQL")).fetchall()
    assert want and diff_rows(got, want) is None


def test_moves_between_the_newest_snapshots_are_the_zone_changes(spark):
    root = data("sf0.01")
    moves = scores.zone_transitions(spark, root).where("from_rank != to_rank")
    newest = moves.where(F.col("to_at") == scores.latest_snapshot(spark, root).first().last_updated)
    assert newest.agg(F.sum("companies")).first()[0] == scores.zone_changes(spark, root).count()


def test_scored_and_unscored_companies_make_up_the_universe(spark):
    from fundlake.plans.landings import clean_universe

    root = data("sf0.01")
    listed = {r.symbol for r in clean_universe(spark, root).select("symbol").collect()}
    unscored = [r.symbol for r in scores.unscored_companies(spark, root).collect()]
    scored = {r.symbol for r in scores.altman_z_latest(spark, root).collect()} & listed
    assert len(unscored) == len(set(unscored)) and set(unscored) == listed - scored


def table(spark, schema, rows):
    """Rows given as dictionaries; measures that aren't named are 0, other fields NULL."""
    blank = {f.name: 0.0 if f.dataType.simpleString() == "double" else None for f in schema.fields}
    return spark.createDataFrame([tuple((blank | r).values()) for r in rows], schema)


def test_zones_and_restatements_by_hand(spark):
    quarter, first, second, third = (datetime(2023, m, 1) for m in (6, 7, 8, 9))
    # With assets and current liabilities of 100 and all else 0, the score is 0.006 times the market value.
    balance = table(spark, BALANCE.schema, [
        {"symbol": s, "last_updated": quarter, "total_assets": 100.0, "current_liabilities": 100.0} for s in "ABC"
    ])
    income = table(spark, INCOME.schema, [{"symbol": s, "last_updated": quarter} for s in "ABC"])
    values = {("A", first): 100, ("A", second): 400, ("A", third): 600, ("B", first): 100, ("B", second): 50,
              ("C", first): 100, ("C", third): 600}
    equity = table(spark, EQUITY_SCHEMA, [{"symbol": s, "last_updated": t, "marketcap": v} for (s, t), v in values.items()])
    low, mid, top = "In Distress", "Gray Zone", "Safe Zone"

    moves = {tuple(r) for r in strength.zone_transitions(balance, income, equity).collect()}
    assert moves == {(first, second, low, mid, 1), (first, second, low, low, 1), (second, third, mid, top, 1)}
    returns = {tuple(r) for r in strength.zone_returns(balance, income, equity).collect()}
    assert returns == {(first, second, low, 2, 1.25, 1), (second, third, mid, 1, 0.5, 0)}

    # A's newest fetch restates current liabilities to 300; C's period was never fetched.
    cells = table(spark, LANDING_SCHEMAS["statement_cells"], [
        {"fetch_id": i, "run_id": 1, "symbol": "A", "statement": "balance_sheet", "fetched_at": at, "landed_at": at,
         "pos": 0, "period": quarter, "item": item, "value": value}
        for i, at, liabilities in ((1, first, 100.0), (2, second, 300.0))
        for item, value in (("Total Assets", 100.0), ("Current Liabilities", liabilities))
    ])
    restated = {r.symbol: r for r in strength.restated_scores(cells, balance, income, equity).collect()}
    assert restated.keys() == {"A", "C"}
    a, c = restated["A"], restated["C"]
    assert (a.stored_z, a.stored_rank) == (pytest.approx(3.6), top)
    assert (a.restated_z, a.restated_rank, a.zone_changed) == (pytest.approx(1.2), low, True)
    assert c.restated_z == c.stored_z and not c.zone_changed


def test_strength_of_empty_tables(spark):
    empty = [spark.createDataFrame([], s) for s in (BALANCE.schema, INCOME.schema, EQUITY_SCHEMA)]
    cells, runs = (spark.createDataFrame([], LANDING_SCHEMAS[n]) for n in ("statement_cells", "load_runs"))
    universe = spark.createDataFrame([("A",)], "symbol string")
    for job in (strength.zone_transitions, strength.zone_returns):
        assert job(*empty).count() == 0
    assert [r.reason for r in strength.unscored_companies(universe, *empty).collect()] == ["no_snapshot"]
    assert strength.piotroski_f_score(cells).count() == 0
    assert strength.point_in_time_panel(universe, cells, runs).count() == 0
