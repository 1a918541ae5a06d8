"""Random landings: the Spark load agrees with a plain Python version of the
same rules, and its laws hold."""

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundlake.contracts import BALANCE, LANDING_SCHEMAS
from fundlake.operators.universe import universe
from fundlake.plans import loads
from fundlake.sources.store import new_store

PERIODS = [datetime(2023, m, 28) for m in (3, 6, 9, 12)]
ITEMS = ["Total Assets", "TOTAL ASSETS", "Working Capital", "Inventory", "Unlisted Item"]
SYMBOLS = ["AAA", "BBB", "CCC", "DDD"]

value = st.one_of(st.floats(-1e6, 1e6, allow_nan=False), st.just(float("nan")), st.none())
fetch = st.fixed_dictionaries({
    "symbol": st.sampled_from(SYMBOLS),
    "minute": st.integers(0, 5),
    "empty": st.booleans(),
    "periods": st.lists(st.sampled_from(PERIODS), min_size=1, max_size=3, unique=True),
    "items": st.lists(st.tuples(st.sampled_from(ITEMS), value), min_size=1, max_size=4),
    "repeat": st.booleans(),
})
marks = st.dictionaries(st.sampled_from(SYMBOLS), st.one_of(st.none(), st.sampled_from(PERIODS)), max_size=4)


def _column(item):
    return item.lower().replace(" ", "_")


def _expected(fetches, stored_marks, listed):
    """The incremental load's rows, written out plainly."""
    newest = {}
    for fid, f in enumerate(fetches, start=1):
        key = (datetime(2024, 1, 1, 0, f["minute"]), fid)
        if f["symbol"] not in newest or key > newest[f["symbol"]][0]:
            newest[f["symbol"]] = (key, fid, f)
    rows = {}
    for sym in listed:
        if sym not in newest or sym not in stored_marks:
            continue
        _, fid, f = newest[sym]
        if f["empty"]:
            continue
        cells = {}
        collided = False
        for item, v in dict(f["items"]).items():
            c = _column(item)
            if c in cells:
                collided = True
            cells[c] = v
        if collided:
            continue
        period = f["periods"][0]
        mark = stored_marks[sym]
        if mark is not None and period <= mark:
            continue
        out = {}
        for c in BALANCE.columns:
            if c not in cells:
                out[c] = 0.0
            else:
                v = cells[c]
                out[c] = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
        rows[sym] = (period, out)
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fetches=st.lists(fetch, min_size=1, max_size=6), stored_marks=marks,
       listed=st.sets(st.sampled_from(SYMBOLS), min_size=1))
def test_load_matches_plain_rules(spark, fetches, stored_marks, listed):
    cells = []
    for fid, f in enumerate(fetches, start=1):
        at = datetime(2024, 1, 1, 0, f["minute"])
        if f["empty"]:
            cells.append((fid, 1, f["symbol"], "balance_sheet", at, at, None, None, None, None))
            continue
        for pos, period in enumerate(f["periods"]):
            for item, v in dict(f["items"]).items():
                row = (fid, 1, f["symbol"], "balance_sheet", at, at, pos, period, item, v)
                cells.append(row)
                if f["repeat"]:
                    cells.append(row)
    cells_df = spark.createDataFrame(cells, LANDING_SCHEMAS["statement_cells"])
    constituents = spark.createDataFrame(
        [(s + "\n", "Co", None, "x", "y") for s in sorted(listed)], LANDING_SCHEMAS["constituents"]
    )
    store = new_store(spark, "test-property")
    stored = [(s, m, *[1.0] * len(BALANCE.columns)) for s, m in stored_marks.items()]
    store.append(spark.createDataFrame(stored, BALANCE.schema), BALANCE.table)
    u = universe(constituents)

    out = loads.run_statement_load(u, cells_df, store, BALANCE)
    got = {r.symbol: r for r in out.rows.collect()}
    want = _expected(fetches, stored_marks, listed)
    assert set(got) == set(want)
    for sym, (period, values) in want.items():
        assert got[sym].last_updated == period
        for c, v in values.items():
            g = got[sym][c]
            assert (g is None and v is None) or (g is not None and v is not None and math.isclose(g, v))

    report = out.report.collect()[0]
    assert report.submissions == len(want)
    assert report.submissions + report.skipped + report.missing == len(listed)
    again = loads.run_statement_load(u, cells_df, store, BALANCE)
    assert again.rows.count() == 0
