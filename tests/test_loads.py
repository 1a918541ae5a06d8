"""Incremental statement loads and snapshot loads on hand-built landings,
plus the laws every load obeys."""

import json
import os
from datetime import datetime

import pytest
from comparison import data
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE, EQUITY_TABLE, LANDING_SCHEMAS
from fundlake.operators import loading
from fundlake.operators.universe import universe
from fundlake.plans import loads
from fundlake.sources.landing import read_cells, read_constituents, read_load_runs
from fundlake.sources.store import new_store

D = {m: datetime(2023, m, 28 if m == 2 else 30 if m in (6, 9, 11, 4) else 31) for m in (3, 6, 9, 12)}
FETCHED = datetime(2024, 1, 2, 6, 10)


def _cells(spec):
    """spec: {symbol: [(period, {item: value})...]} in payload order; None = empty payload."""
    rows, fid = [], 0
    for symbol, periods in spec.items():
        fid += 1
        if periods is None:
            rows.append((fid, 1, symbol, "balance_sheet", FETCHED, FETCHED, None, None, None, None))
            continue
        for pos, (period, items) in enumerate(periods):
            for item, value in items.items():
                rows.append((fid, 1, symbol, "balance_sheet", FETCHED, FETCHED, pos, period, item, value))
    return rows


FULL = {"Total Assets": 100.0, "Working Capital": 20.0, "Inventory": 5.0, "Total Debt": 7.0}


@pytest.fixture()
def case(spark):
    cells = _cells({
        "NEWER": [(D[9], FULL), (D[6], FULL)],
        "RESTATED": [(D[9], {**FULL, "Total Assets": 101.0})],
        "OLDER": [(D[6], FULL)],
        "UNSEEN": [(D[9], FULL)],
        "GAP": [(D[9], FULL), (D[6], FULL)],
        "OLDFIRST": [(D[6], FULL), (D[9], FULL)],
        "TWICE": [(D[9], FULL)],
        "EMPTY": None,
        "NULLMARK": [(D[9], FULL)],
        "UNLISTED": [(D[9], FULL)],
        "SPARSE": [(D[9], {"Total Assets": 100.0, "Total Debt": float("nan"), "working capital": 3.0})],
    })
    marks = {
        "NEWER": D[6], "RESTATED": D[9], "OLDER": D[9], "GAP": D[3], "OLDFIRST": D[6],
        "TWICE": D[6], "EMPTY": D[6], "NULLMARK": None, "UNLISTED": D[6], "SPARSE": D[6],
    }
    stored = [(s, m, *[1.0] * len(BALANCE.columns)) for s, m in marks.items()]
    listed = [s for s in marks if s != "UNLISTED"] + ["UNSEEN", "TWICE\n", "\nTWICE"]
    constituents = spark.createDataFrame(
        [(s, "Co", "Tech", "Software", "Town") for s in listed], LANDING_SCHEMAS["constituents"]
    )
    store = new_store(spark, "test-load")
    store.append(spark.createDataFrame(stored, BALANCE.schema), BALANCE.table)
    return (
        universe(constituents),
        spark.createDataFrame(cells, LANDING_SCHEMAS["statement_cells"]),
        store,
    )


def _status(outcome):
    return {r.symbol: r.status for r in outcome.classified.select("symbol", "status").distinct().collect()}


def test_incremental_statuses_and_rows(case):
    u, cells, store = case
    out = loads.run_statement_load(u, cells, store, BALANCE)
    assert _status(out) == {
        "NEWER": "written", "RESTATED": "skipped", "OLDER": "skipped", "UNSEEN": "missing",
        "GAP": "written", "OLDFIRST": "skipped", "TWICE": "written", "EMPTY": "missing",
        "NULLMARK": "written", "SPARSE": "written",
    }
    rows = {r.symbol: r for r in out.rows.collect()}
    assert set(rows) == {"NEWER", "GAP", "TWICE", "NULLMARK", "SPARSE"}
    assert all(r.last_updated == D[9] for r in rows.values())
    assert rows["SPARSE"].inventory == 0.0
    assert rows["SPARSE"].total_debt is None
    assert rows["SPARSE"].working_capital == 3.0
    assert rows["NEWER"].total_assets == 100.0 and rows["NEWER"].share_issued == 0.0
    report = out.report.collect()[0]
    assert (report.submissions, report.skipped, report.missing) == (5, 3, 2)


def test_rerun_writes_nothing(case):
    u, cells, store = case
    loads.run_statement_load(u, cells, store, BALANCE)
    again = loads.run_statement_load(u, cells, store, BALANCE)
    assert again.rows.count() == 0
    r = again.report.collect()[0]
    assert r.submissions == 0 and r.skipped + r.missing == u.count()


def test_bootstrap_writes_unseen(case):
    u, cells, store = case
    out = loads.run_statement_load(u, cells, store, BALANCE, loading.BOOTSTRAP)
    assert _status(out)["UNSEEN"] == "written"
    assert "UNSEEN" in {r.symbol for r in out.rows.collect()}


def test_backfill_writes_every_newer_period(case):
    u, cells, store = case
    out = loads.run_statement_load(u, cells, store, BALANCE, loading.BACKFILL)
    got = {(r.symbol, r.last_updated) for r in out.rows.collect()}
    assert ("GAP", D[9]) in got and ("GAP", D[6]) in got
    assert ("OLDFIRST", D[9]) in got
    assert ("NULLMARK", D[9]) in got
    assert not any(s in ("UNSEEN", "UNLISTED", "EMPTY") for s, _ in got)


def test_by_date_loads_payloads_listed_oldest_first(case):
    u, cells, store = case
    out = loads.run_statement_load(u, cells, store, BALANCE, by="date")
    assert _status(out)["OLDFIRST"] == "written"
    rows = {r.symbol: r.last_updated for r in out.rows.collect()}
    assert rows["OLDFIRST"] == D[9] and rows["NEWER"] == D[9]


def test_store_holds_appended_rows(case):
    u, cells, store = case
    before = store.read(BALANCE.table).count()
    out = loads.run_statement_load(u, cells, store, BALANCE)
    assert store.read(BALANCE.table).count() == before + out.rows.count()
    assert store.read(BALANCE.table).schema == BALANCE.schema


@pytest.fixture(scope="module")
def small():
    root = data("sf0.001")
    if not os.path.isdir(root):
        pytest.skip(f"{root} absent")
    return root


def test_counts_sum_to_universe(spark, small):
    u = universe(read_constituents(spark, small))
    n = u.count()
    for contract in (BALANCE,):
        store = loads.trial_store(spark, small, "test-sum")
        r = loads.run_statement_load(u, read_cells(spark, small), store, contract).report.collect()[0]
        assert r.submissions + r.skipped + r.missing == n


def test_replay_equals_running_each_load_in_turn(spark, small):
    """The set-based replay appends exactly what running the incremental
    load once per run, in time order, appends."""
    replayed = loads.replay_statement_runs(spark, small, BALANCE)
    got = sorted((r.run_id, r.symbol, r.last_updated, r.total_assets) for r in replayed.rows.collect())

    store = loads.trial_store(spark, small, "test-replay")
    u = universe(read_constituents(spark, small))
    cells = read_cells(spark, small)
    runs = read_load_runs(spark, small).where(F.col("dataset") == BALANCE.table)
    want = []
    for run in runs.orderBy("started_at", "run_id").collect():
        out = loads.run_statement_load(u, cells.where(F.col("run_id") == run.run_id), store, BALANCE)
        want += [(run.run_id, r.symbol, r.last_updated, r.total_assets) for r in out.rows.collect()]
    assert got == sorted(want)


def _profiles(spark, payloads):
    rows = [
        (i + 1, run, sym, FETCHED, FETCHED, text) for i, (run, sym, text) in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, LANDING_SCHEMAS["profile_payloads"])


def test_snapshot_load_fills_and_types(spark):
    payloads = _profiles(spark, [
        (10, "AAA", json.dumps({"symbol": "AAA", "marketCap": 200, "forwardPE": None, "shortName": "A"})),
        (10, "BBB", json.dumps({"symbol": "BBB", "marketCap": 200.0, "extra": {"x": 1}, "officers": [1]})),
        (10, "CCC", json.dumps({"marketCap": 1.5e9})),
        (10, "DDD", '{"symbol": "DDD", "marketCap": 5'),
        (10, "EEE", json.dumps({"symbol": "EEE", "marketCap": 1, "MarketCap": 2})),
        (20, "AAA", json.dumps({"symbol": "AAA", "marketCap": 200, "forwardPE": None, "shortName": "A"})),
    ])
    runs = spark.createDataFrame(
        [(10, "equity_info", datetime(2024, 1, 1, 8), datetime(2024, 1, 1, 9), "complete"),
         (20, "equity_info", datetime(2024, 2, 1, 8), datetime(2024, 2, 1, 9), "complete")],
        LANDING_SCHEMAS["load_runs"],
    )
    u = spark.createDataFrame([(s,) for s in ("AAA", "BBB", "CCC", "DDD", "EEE")], "symbol string")
    store = new_store(spark, "test-snapshot")
    out = loads.run_snapshot_load(u, payloads, runs, store)
    rows = {(r.symbol, r.last_updated): r for r in out.rows.collect()}
    assert len(rows) == 4
    a = rows[("AAA", datetime(2024, 1, 1, 8))]
    assert a.marketcap == 200 and a.beta == 0.0 and a.forwardpe is None and a.sector == "0"
    assert rows[("BBB", datetime(2024, 1, 1, 8))].marketcap == 200
    assert rows[("CCC", datetime(2024, 1, 1, 8))].marketcap == 1_500_000_000
    b = rows[("AAA", datetime(2024, 2, 1, 8))]
    assert {k: v for k, v in a.asDict().items() if k != "last_updated"} == {
        k: v for k, v in b.asDict().items() if k != "last_updated"
    }
    assert store.read(EQUITY_TABLE).count() == 4
    report = {r.run_id: r for r in out.report.collect()}
    assert report[10].submissions == 3 and report[10].quarantined == 2 and report[10].missing == 2


def test_ad_hoc_snapshot_stamps_one_time(spark):
    payloads = _profiles(spark, [
        (10, "AAA", json.dumps({"symbol": "AAA", "marketCap": 1})),
        (20, "AAA", json.dumps({"symbol": "AAA", "marketCap": 2})),
        (20, "BBB", json.dumps({"marketCap": 3})),
    ])
    u = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    when = datetime(2024, 5, 1, 9)
    out = loads.load_snapshot_now(u, payloads, new_store(spark, "test-now"), when)
    rows = {r.symbol: r for r in out.rows.collect()}
    assert set(rows) == {"AAA", "BBB"} and {r.last_updated for r in rows.values()} == {when}
    assert rows["AAA"].marketcap == 2
