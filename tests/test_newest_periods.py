"""The newest usable fetch of a period, also where newer ones can't be used."""

from datetime import datetime, timedelta

import pytest
from comparison import data
from pyspark.sql import functions as F

from fundlake.contracts import LANDING_SCHEMAS
from fundlake.operators.cells import newest_period_cells, normalized_cells
from fundlake.sources.landing import read_cells

PERIODS = [datetime(2024, 3, 31), datetime(2023, 12, 31)]


def cell(fetch_id, period, item, value, symbol="AA"):
    at = datetime(2024, 5, 1) + timedelta(days=fetch_id)
    return (fetch_id, 1, symbol, "cashflow", at, at, 0, PERIODS[period] if item else None, item, value)


def test_falls_back_to_an_older_fetch_where_all_names_collide(spark):
    cells = spark.createDataFrame([  # made up for the test
        cell(1, 0, "Free Cash Flow", 1.0), cell(1, 1, "Free Cash Flow", 2.0), cell(1, 1, "Gone Later", 2.5),
        cell(2, 0, "Free Cash Flow", 3.0), cell(2, 0, "free cash flow", 4.0), cell(2, 1, "Free Cash Flow", 5.0),
        cell(3, 0, None, None), cell(2, 0, "Free Cash Flow", 3.0), cell(4, 0, "Depreciation", 6.0, "BB"),
    ], LANDING_SCHEMAS["statement_cells"])
    found = {(r.symbol, r.period, r.column_name): r.value for r in newest_period_cells(cells).collect()}
    assert found == {
        ("AA", PERIODS[0], "free_cash_flow"): 1.0, ("AA", PERIODS[1], "free_cash_flow"): 5.0, ("BB", PERIODS[0], "depreciation"): 6.0,
    }
    only = spark.createDataFrame([("AA", PERIODS[1])], "symbol string, period timestamp_ntz")
    assert [r.value for r in newest_period_cells(cells, only).collect()] == [5.0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_choosing_among_all_usable_cells(spark, folder):
    cells = read_cells(spark, data(folder))
    usable = normalized_cells(cells).where("period is not null")
    best = usable.groupBy("statement", "symbol", "period").agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    columns = ["fetch_id", "symbol", "period", "column_name", "value"]
    want = usable.join(best, ["statement", "symbol", "period", "fetch_id"]).select(*columns)
    got = newest_period_cells(cells).select(*columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
