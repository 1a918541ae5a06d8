"""Queries checked against exact or brute-force versions, and the laws of
the rewriting jobs."""

import json
import math
import os

import pytest
from comparison import data
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE
from fundlake.plans import landings, loads, scores
from fundlake.sources.landing import read_cells, read_profiles


@pytest.fixture(scope="module")
def root():
    r = data("sf0.01")
    if not os.path.isdir(r):
        pytest.skip(f"{r} absent")
    return r


def _rank_ok(values, q, got):
    """``got`` is a value whose 1-based ascending rank is within 0.01*n (at
    least 1) of ceil(q*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, rel_tol=1e-12, abs_tol=1e-9)]
    return any(abs(r - target) <= tol for r in ranks)


def test_sector_quantiles_within_rank_tolerance(spark, root):
    drivers = scores.score_drivers(spark, root)
    snap = scores.scoring.latest_market(spark.read.parquet(os.path.join(root, "equity_info.parquet")))
    exact = drivers.join(snap.select("symbol", "sector"), "symbol").where(F.col("alt_z").isNotNull())
    by_sector = {}
    for r in exact.collect():
        by_sector.setdefault(r.sector, []).append(r.alt_z)
    got = scores.sector_score_quantiles(spark, root).collect()
    assert {r.sector for r in got} == set(by_sector)
    for r in got:
        vals = by_sector[r.sector]
        assert r.n == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, q, v), (r.sector, q)


def test_fetch_lag_quantiles_within_rank_tolerance(spark, root):
    from fundlake.operators.cells import fetch_facts

    facts = fetch_facts(read_cells(spark, root)).where(~F.col("empty")).collect()
    lags = {}
    for f in facts:
        lags.setdefault(f.statement, []).append((f.fetched_at - f.first_period).total_seconds() / 86400)
    for r in landings.fetch_lag_quantiles(spark, root).collect():
        assert r.n == len(lags[r.statement])
        assert _rank_ok(lags[r.statement], 0.5, r.p50) and _rank_ok(lags[r.statement], 0.9, r.p90)


def test_approx_ticker_counts_within_five_percent(spark, root):
    cells = read_cells(spark, root).select("run_id", "symbol")
    payloads = read_profiles(spark, root).select("run_id", "symbol")
    exact = {r.run_id: r.n for r in cells.unionByName(payloads).groupBy("run_id").agg(
        F.count_distinct("symbol").alias("n")).collect()}
    got = {r.run_id: r.tickers for r in landings.approx_ticker_counts(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_dedupe_twice_gives_the_same_table(spark, root):
    store = loads.trial_store(spark, root, "test-dedupe")
    first = sorted(map(tuple, loads.dedupe_history(store, BALANCE).collect()), key=repr)
    second = sorted(map(tuple, loads.dedupe_history(store, BALANCE).collect()), key=repr)
    assert first == second
    quarantined = store.read(f"{BALANCE.table}_quarantine", BALANCE.schema)
    assert quarantined.where(F.col("last_updated").isNotNull()).count() == 0


def test_upsert_again_changes_nothing(spark, root):
    store = loads.trial_store(spark, root, "test-upsert")
    cells = read_cells(spark, root)
    once = sorted(map(tuple, loads.upsert_restatements(cells, store, BALANCE).collect()), key=repr)
    twice = sorted(map(tuple, loads.upsert_restatements(cells, store, BALANCE).collect()), key=repr)
    assert once == twice
    fetched = {(r.symbol, r.last_updated) for r in landings.conformed_balance(spark, root).collect()}
    merged = [(r[0], r[1]) for r in once if (r[0], r[1]) in fetched]
    assert len(merged) == len(set(merged)) == len(fetched)
