"""Jobs that fail after their append and run again, and payloads that only look like JSON."""

from datetime import datetime

import pytest
from comparison import data
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE
from fundlake.plans import loads, scores
from fundlake.sources import store as store_module
from fundlake.sources.store import CatalogStore, TableStore, new_store, trial_store


def test_snapshot_load_rerun_stores_each_row_once(spark):
    root = data("sf0.001")
    store = trial_store(spark, root, "rerun")
    universe = loads.universe_of(loads.read_constituents(spark, root))
    inputs = universe, loads.read_profiles(spark, root), loads.read_load_runs(spark, root)
    first = loads.run_snapshot_load(*inputs, store).rows.count()
    stored = store.read("equity_info").count()
    assert loads.run_snapshot_load(*inputs, store).rows.count() == first > 0
    assert store.read("equity_info").count() == stored


def test_repeated_refresh_stores_nothing_new_and_keeps_the_scores(spark):
    root = data("sf0.001")
    store = trial_store(spark, root, "refresh-twice")
    tables = ("balance_sheet", "income_sheet", "cashflow", "equity_info")

    def run():
        rows = {r.symbol: r for r in loads.refresh_and_score(spark, root, store).collect()}
        aside = store.read("profile_quarantine", loads.QUARANTINE_SCHEMA).count()
        return rows, [store.read(t).count() for t in tables], aside

    before = {r.symbol: r.alt_z for r in scores.altman_z_latest(spark, root).collect()}
    first, stored, aside = run()
    again, *rest = run()
    assert rest == [stored, aside] and len(first) > 0
    assert {s: r.previous_z for s, r in first.items()} == {s: before.get(s) for s in first}
    assert {s: r.alt_z for s, r in again.items()} == {s: r.alt_z for s, r in first.items()}
    assert all(r.previous_z == r.alt_z and r.previous_rank == r.altz_rank for r in again.values())
    reports = store.read("load_reports", loads.REPORT_SCHEMA)
    assert reports.count() == 8 and reports.where("submissions > 0").count() >= 4


def test_rewrite_that_fails_midway_leaves_the_table_whole(spark):
    store = new_store(spark, "whole")
    rows = trial_store(spark, data("sf0.001"), "given").read(BALANCE.table)
    store.append(rows, BALANCE.table)
    broken = rows.withColumn("symbol", F.when(F.col("symbol") == rows.first().symbol, F.raise_error(F.lit("made up"))).otherwise("x"))
    with pytest.raises(Exception, match="made up"):
        store.replace(broken, BALANCE.table)
    assert store.read(BALANCE.table).count() == rows.count() > 1
    store.replace(store.read(BALANCE.table).limit(1), BALANCE.table)
    assert store.read(BALANCE.table).count() == 1


@pytest.mark.parametrize("job", [
    lambda spark, store: loads.dedupe_history(store),
    lambda spark, store: loads.upsert_restatements(loads.read_cells(spark, data("sf0.001")), store),
])
@pytest.mark.parametrize("when", ["before the switch", "after the switch"])
def test_rewrite_stopped_around_its_switch_can_be_repeated(spark, monkeypatch, job, when):
    given = trial_store(spark, data("sf0.001"), "given").read(BALANCE.table)
    expected, store = new_store(spark, "expected"), new_store(spark, "stopped")
    for s in (expected, store):
        s.append(given, BALANCE.table)
    want = sorted(map(str, job(spark, expected).collect()))
    before, switch = sorted(map(str, given.collect())), store_module.touch

    def stop(*where):
        if when == "after the switch":
            switch(*where)
        raise OSError("made up")

    monkeypatch.setattr(store_module, "touch", stop)
    with pytest.raises(OSError, match="made up"):
        job(spark, store)
    fresh = TableStore(spark, store.root)  # as another program would read it
    assert sorted(map(str, fresh.read(BALANCE.table).collect())) == (want if when == "after the switch" else before)
    monkeypatch.undo()
    assert sorted(map(str, job(spark, store).collect())) == want != before


@pytest.mark.parametrize("buckets", [None, 3])
def test_catalog_table_is_rewritten_by_pointing_it_elsewhere(spark, buckets):
    store = CatalogStore(spark, buckets=buckets)
    rows = trial_store(spark, data("sf0.001"), "given").read(BALANCE.table).distinct()
    schema, name = BALANCE.schema, f"rewritten_balance_{buckets}"
    for given in (rows, rows.limit(5), store):
        given = given.read(name, schema).limit(2) if given is store else given
        n = given.count()
        store.replace(given, name, schema)
        assert store.read(name, schema).count() == n
    store.append(rows.limit(1), name, schema)
    assert store.read(name, schema).count() == 3


def profile(fetch_id, symbol, payload, at=datetime(2024, 1, 1)):
    return (fetch_id, 1, symbol, at, at, payload)


def test_failed_rewrite_sets_undated_rows_aside_once(spark, monkeypatch):
    store = trial_store(spark, data("sf0.01"), "rewrite")
    undated = store.read(BALANCE.table).where("last_updated is null").count()

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(TableStore, "replace", fail)
        loads.dedupe_history(store)
    loads.dedupe_history(store)
    assert store.read(f"{BALANCE.table}_quarantine", BALANCE.schema).count() == undated > 0
