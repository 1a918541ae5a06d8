"""Item histories, renamed companies, reported figures, overdue statements, fitted and stored scores."""

import itertools
import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from comparison import data, diff_rows, duck_connection
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE, EQUITY_SCHEMA, EQUITY_TABLE, INCOME, LANDING_SCHEMAS
from fundlake.operators import renames, risk, scoring
from fundlake.plans import audits, company_sql, score_table, scores
from fundlake.sources import landing
from fundlake.sources.store import scratch_dir
from fundlake.streaming import overdue

JOBS = {
    "item_history": audits.item_history,
    "value_outliers": audits.value_outliers,
    "beneish_m_score": scores.beneish_m_score,
    "sector_results": scores.sector_results,
    "overdue_statements": overdue.overdue_statements,
    "incremental_scores": score_table.incremental_scores,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, folder, name):
    got = [tuple(r) for r in JOBS[name](spark, data(folder)).collect()]
    want = duck_connection(data(folder)).execute(getattr(company_sql, f"{name.upper()}_SQL")).fetchall()
    assert want and diff_rows(got, want) is None


def test_history_at_a_run_gives_the_figures_known_then(spark):
    root = data("sf0.001")
    spans = audits.item_history(spark, root).where("column_name = 'total_revenue' and statement = 'income_stmt'").collect()
    known = {(s.symbol, s.period): [] for s in spans}
    for s in spans:
        known[s.symbol, s.period].append(s)
    panel = scores.point_in_time_panel(spark, root).where("income_period is not null").collect()
    assert panel
    for row in panel:
        now = [
            s.value for s in known[row.symbol, row.income_period]
            if s.known_from <= row.as_of and (s.known_to is None or row.as_of < s.known_to)
        ]
        assert now == [row.total_revenue]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [r.name for r in landing.read_stored(spark, data("sf0.01"), "equity_info").select(
        renames.comparable_name("shortname").alias("name")).where("name is not null").distinct().orderBy("name").collect()]

    def changed(name):
        for _ in range(rng.integers(0, 6)):
            at = rng.integers(0, len(name) + 1)
            name = name[:at] + str(rng.choice(["", "e", "zé", "𝒳"])) + name[at + rng.integers(0, 2):]
        return name or "x"

    left = sorted({*base, "a", "ab", "aaaaaa", "abcde"})
    right = sorted({*map(changed, left), "b", "aaaaaaa", "abcdx"})
    frames = [spark.createDataFrame([(n,) for n in names], "name string") for names in (left, right)]
    found = renames.similar_names(*frames)
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().toString()) and "NestedLoop" not in plan
    want = {(a, b) for a, b in itertools.product(left, right) if edits(a, b) * 5 <= max(len(a), len(b))}
    assert {(r.a, r.b) for r in found.collect()} == want and len(want) > 50


def test_renamed_companies_by_hand(spark):
    days = [datetime(2024, m, 1) for m in (1, 2, 3)]

    def row(symbol, at, name, cap=1):
        return tuple(({f.name: None for f in EQUITY_SCHEMA.fields} | {
            "symbol": symbol, "last_updated": days[at], "shortname": name, "marketcap": cap}).values())

    equity = spark.createDataFrame([  # made up for the test
        row("OLD", 0, "Merten Foods Inc."), row("OLD", 0, "Wrong Name", None), row("OLD", 0, "Merten Foods Inc."),
        row("TWIN", 0, " MERTEN foods inc. "), row("LATE", 1, "Merten Foods Inc."), row("BLANK", 0, "0"),
        row("NEW2", 1, "Merten Foods Inc"), row("NEW1", 1, "Merten Food Inc."), row("NEW3", 2, "0"), row("STAY", 0, "Merten Foods Inc."),
        row("NEW1", 2, "Other"), row("NEW2", 2, "Other"), row("STAY", 2, "Merten Foods Inc."),
    ], EQUITY_SCHEMA)
    listed = spark.createDataFrame([("OLD",), ("STAY",)], "symbol string")
    rows = {r.symbol: tuple(r)[1:] for r in renames.renamed_companies(listed, equity).collect()}
    near = 1 - 1 / 17
    assert rows == {
        "OLD": ("Merten Foods Inc.", days[0], True, "LATE", "Merten Foods Inc.", 1.0),
        "TWIN": (" MERTEN foods inc. ", days[0], False, "LATE", "Merten Foods Inc.", 1.0),
        "LATE": ("Merten Foods Inc.", days[1], False, None, None, None),
        "BLANK": ("0", days[0], False, None, None, None),
    }
    rows = {r.symbol: r for r in renames.renamed_companies(listed, equity.where("symbol != 'LATE'")).collect()}
    assert (rows["OLD"].new_symbol, rows["OLD"].likeness) == ("NEW1", near)


def history(root, spark):
    return [landing.read_stored(spark, root, t) for t in (BALANCE.table, INCOME.table, EQUITY_TABLE)]


def same_scores(table, *tables):
    def read(df):
        return [tuple(r) for r in df.select(*scoring.SCORE_COLUMNS).collect()]

    return diff_rows(read(table.read()), read(scoring.altman_z(*tables))) is None


def test_score_table_equals_a_recomputation_after_every_append(spark, monkeypatch):
    balance, income, equity = [t.persist() for t in history(data("sf0.001"), spark)]
    times = [r[0] for r in equity.select("last_updated").distinct().orderBy("last_updated").collect()]
    half = F.pmod(F.xxhash64("symbol", "last_updated"), F.lit(2)) == 0
    now = [balance.where(half), income.where(half), equity.where(F.col("last_updated") == times[0])]
    table = score_table.ScoreTable(spark, scratch_dir(spark, "score-table-test"))
    table.start(*now)
    assert same_scores(table, *now) and table.read().count()
    steps = [
        (0, table.add_balance, balance.where(~half)), (0, table.add_balance, balance.limit(9)),
        (2, table.add_snapshot, equity.where((F.col("last_updated") == times[1]) & half)),
        (1, table.add_income, income.where(~half)),
        (2, table.add_snapshot, equity.where((F.col("last_updated") == times[1]) & ~half)),
        (2, table.add_snapshot, equity.where(F.col("last_updated") == times[0])),
        (2, table.add_snapshot, equity.where(F.col("last_updated") == times[2])),
    ]
    for at, add, rows in steps:
        before = sorted(map(str, table.read().collect()))
        with monkeypatch.context() as m:
            m.setattr(score_table, "touch", lambda *a: (_ for _ in ()).throw(OSError("made up")))
            try:
                add(rows)
            except OSError:
                assert sorted(map(str, table.read().collect())) == before
        add(rows)
        now[at] = now[at].unionByName(rows)
        assert same_scores(table, *now)
    # Plans of later tests would read these tables from the cache.
    for cached in (balance, income, equity):
        cached.unpersist()


def test_restarted_watch_reports_each_lapse_once_in_any_order(spark, tmp_path):
    root = data("sf0.01")
    listed = audits._universe(spark, root)
    cells = landing.read_cells(spark, root)
    want = sorted(map(str, overdue.overdue_statements(spark, root).collect()))
    for order in ("landed_at", "-landed_at"):
        folder, work = str(tmp_path / order / "landed"), str(tmp_path / order / "work")
        cut = [datetime(2024, 1, 1) + timedelta(days=90 * i) for i in range(6)]
        parts = [cells.where((F.col("landed_at") >= a) & (F.col("landed_at") < b)) for a, b in itertools.pairwise(cut)]
        for part in parts if order == "landed_at" else reversed(parts):
            part.write.mode("append").parquet(folder)
            stream = spark.readStream.schema(LANDING_SCHEMAS["statement_cells"]).parquet(folder)
            result = overdue.watch_statements(spark, stream, listed, work)
        assert sorted(map(str, result.collect())) == want and want
        reports = spark.read.parquet(os.path.join(work, "reports")).drop("batch")
        assert reports.count() == reports.select(*overdue.KEY).distinct().count()
        if order == "landed_at":
            assert sorted(map(str, reports.collect())) == want


def test_fitted_weights_minimise_the_loss_over_falls_known_by_then(spark):
    tables = history(data("sf0.1"), spark)
    fitted = risk.fitted_scores(*tables)
    samples = risk.outcomes(*tables).toPandas()
    weights = fitted.weights.collect()
    assert len(weights) == 2
    for at, *w in weights:
        known = samples[(samples.to_at <= at) & samples.fell.notna()]
        x, y = known[list(risk.RATIOS)].to_numpy(), known.fell.to_numpy(float)
        scale = x.std(0, ddof=1)
        x, w = np.c_[np.ones(len(x)), x / scale], np.array([w[0], *(w[1:] * scale)])
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + 0.01 * np.r_[0, w[1:]]
        assert np.abs(slope).max() < 1e-6
    cut = weights[0][0]
    past = risk.fitted_scores(*[t.where(F.col("last_updated") <= F.lit(cut)) for t in tables]).scores
    before = {r.symbol: r.fall_risk for r in past.collect()}
    after = {r.symbol: r.fall_risk for r in fitted.scores.where(F.col("snapshot_at") == F.lit(cut)).collect()}
    assert before.keys() == after.keys() and all(abs(before[s] - after[s]) < 1e-9 for s in after)
    ranking = fitted.ranking.collect()
    assert ranking and all(0 <= r.fall_risk_auc <= 1 and 0 <= r.alt_z_auc <= 1 for r in ranking)
