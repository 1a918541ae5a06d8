"""Physical plans: no pairing of all rows, no Python in the hot path,
filters and column pruning reach the Parquet scan."""

import os

import pytest
from comparison import data

from fundlake.contracts import BALANCE
from fundlake.operators import loading, scoring
from fundlake.operators.universe import universe
from fundlake.plans import audits, landings, scores
from fundlake.sources.landing import read_cells, read_constituents, read_load_runs, read_profiles, read_stored
from fundlake.sources.store import CatalogStore

JOBS = [
    scores.altman_z, scores.altman_z_latest, scores.altman_z_by_snapshot, scores.zone_changes,
    scores.top_scores_by_sector, audits.statement_load_status, audits.latest_fundamentals,
    audits.restatement_report, audits.coverage_matrix, audits.ttm_income, audits.period_gaps,
    landings.normalized_cells, landings.conformed_balance, landings.run_summary,
    landings.profile_contract_audit,
]


@pytest.fixture(scope="module")
def root():
    r = data("sf0.001")
    if not os.path.isdir(r):
        pytest.skip(f"{r} absent")
    return r


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pairing_and_no_python(spark, root, job):
    plan = plan_of(job(spark, root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{job.__name__}: {bad}"


def test_statement_filter_reaches_the_scan(spark, root):
    plan = plan_of(landings.conformed_balance(spark, root))
    assert "EqualTo(statement,balance_sheet)" in plan


def test_score_reads_only_the_columns_it_uses(spark, root):
    plan = plan_of(scores.altman_z(spark, root))
    balance_scan = [l for l in plan.split("\n") if "balance_sheet.parquet" in l][0]
    listed = balance_scan.split("FileScan parquet [")[1].split("]")[0]
    columns = {c.split("#")[0] for c in listed.split(",")}
    assert columns == {"symbol", "working_capital", "total_assets", "retained_earnings", "current_liabilities"}


def test_cells_scan_skips_landing_times_when_unused(spark, root):
    plan = plan_of(landings.normalized_cells(spark, root))
    scan = [l for l in plan.split("\n") if "statement_cells.parquet" in l][0]
    assert "landed_at" not in scan


def test_load_plan_shuffles_cells_by_fetch_only(spark, root):
    u = universe(read_constituents(spark, root))
    df = loading.plan_load(u, read_cells(spark, root), read_stored(spark, root, "balance_sheet"), BALANCE)
    plan = plan_of(df)
    cell_shuffles = [
        l for l in plan.split("\n") if "Exchange hashpartitioning(fetch_id" in l
    ]
    assert cell_shuffles and all("REPARTITION_BY_COL" in l for l in cell_shuffles)
    assert "CartesianProduct" not in plan


def test_older_fetches_are_dropped_before_the_shuffle(spark, root):
    u = universe(read_constituents(spark, root))
    df = loading.plan_load(u, read_cells(spark, root), read_stored(spark, root, "balance_sheet"), BALANCE)
    below = plan_of(df).split("REPARTITION_BY_COL")[1]
    joins = [l for l in below.split("\n") if "Join" in l or "Exchange" in l or "FileScan" in l]
    assert "BroadcastHashJoin" in joins[0] and "LeftSemi" in joins[0]


@pytest.mark.parametrize(
    "job", [landings.flatten_profiles, landings.profile_quarantine, landings.profile_contract_audit, landings.run_summary, landings.late_fetches],
    ids=lambda j: j.__name__,
)
def test_no_payload_is_shuffled(spark, root, job):
    lines = plan_of(job(spark, root)).split("\n")
    sent = [below for line, below in zip(lines, lines[1:]) if "Exchange" in line]
    assert sent and not any("payload#" in line for line in sent)


def test_late_fetches_read_no_payload(spark, root):
    assert "payload:string" not in plan_of(landings.late_fetches(spark, root))


def test_restatements_meet_fetched_values_before_they_are_taken_apart(spark, root):
    plan = plan_of(audits.restatement_report(spark, root))
    assert plan.index("Generate") < plan.index("SortMergeJoin" if "SortMergeJoin" in plan else "HashJoin")


def test_scores_read_bucketed_tables_without_a_shuffle(spark, root):
    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed")
    store, tables = CatalogStore(spark, "bucketed", buckets=4), ("balance_sheet", "income_sheet", "equity_info")
    for table in tables:
        store.append(read_stored(spark, root, table).limit(50), table)
        store.replace(read_stored(spark, root, table), table)
        store.append(read_stored(spark, root, table).limit(9), table)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        scored = scoring.altman_z(*map(store.read, tables))
        plan = plan_of(scored)
        assert plan.count("SortMergeJoin") == 2 and "Exchange hashpartitioning" not in plan
        assert scored.count() == scores.altman_z(spark, root).count()
    finally:
        spark.conf.set(threshold, before)
