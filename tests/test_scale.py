"""Large tables are dealt into more partitions, so that a task's memory stays the same."""

import os
import re
from datetime import datetime

import pytest
from comparison import data, diff_rows
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE, CASHFLOW, INCOME, LANDING_SCHEMAS
from fundlake.operators import cells, common, loading
from fundlake.operators.universe import universe
from fundlake.plans import audits, landings, scores
from fundlake.sources.landing import read_cells, read_constituents, read_load_runs, read_stored

AT = datetime(2024, 1, 5)


def largest_shuffle(df) -> int:
    """The most partitions of any shuffle in a plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max([int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)], default=0)


JOBS = {
    "restatement_report": audits.restatement_report,
    "conformed_cashflow": landings.conformed_cashflow,
    "point_in_time_panel": scores.point_in_time_panel,
    "conformed_balance": landings.conformed_balance,
    "conformed_income": landings.conformed_income,
    "value_outliers": audits.value_outliers,
    "item_history": audits.item_history,
    "normalized_cells": landings.normalized_cells,
    "transpose_statements": landings.transpose_statements,
    "cell_quarantine": landings.cell_quarantine,
    "fetch_lag_quantiles": landings.fetch_lag_quantiles,
    "contract_audit": landings.contract_audit,
    "coverage_matrix": audits.coverage_matrix,
    "load_report": audits.load_report,
    "newest_payloads": landings.newest_payloads,
}


@pytest.mark.parametrize("name", JOBS)
def test_more_cells_are_dealt_into_more_partitions(spark, monkeypatch, name):
    root = data("sf0.001")
    want = [tuple(r) for r in JOBS[name](spark, root).collect()]
    monkeypatch.setattr(common, "ROWS_A_TASK", 100)
    dealt = JOBS[name](spark, root)
    assert largest_shuffle(dealt) >= 20 > largest_shuffle(read_cells(spark, root).distinct())
    assert diff_rows([tuple(r) for r in dealt.collect()], want) is None


@pytest.mark.parametrize("contract", [BALANCE, CASHFLOW, INCOME], ids=lambda c: c.table)
def test_replay_deals_more_cells_into_more_partitions(spark, monkeypatch, contract):
    root = data("sf0.001")
    runs = read_load_runs(spark, root).where(F.col("dataset") == contract.table)
    inputs = universe(read_constituents(spark, root)), read_cells(spark, root), read_stored(spark, root, contract.table)
    want = [tuple(r) for r in loading.replay_plan(*inputs, contract, runs).collect()]
    monkeypatch.setattr(common, "ROWS_A_TASK", 100)
    dealt = loading.replay_plan(*inputs, contract, runs)
    assert largest_shuffle(dealt) >= 20
    assert diff_rows([tuple(r) for r in dealt.collect()], want) is None and want


def test_newest_fetches_are_chosen_without_sorting_cells(spark):
    early, late = datetime(2024, 1, 5), datetime(2024, 1, 6)
    landed = [(3, "A", early), (1, "A", late), (2, "A", late), (2, "A", late), (5, "B", None), (4, "B", early)]
    chosen = cells.newest_fetch(spark.createDataFrame(landed, "fetch_id long, symbol string, fetched_at timestamp_ntz"), "symbol")
    assert sorted(tuple(r) for r in chosen.collect()) == [("A", 2), ("B", 4)]
    # Plans are read from the bottom: the first step over the cells hashes them.
    steps = re.findall(r"(HashAggregate|Sort) ?[(\[]", chosen._jdf.queryExecution().sparkPlan().toString())
    assert steps[-1] == "HashAggregate"


@pytest.mark.parametrize("dealt", [cells.by_fetch, cells.newest_only], ids=["all", "newest"])
def test_writers_of_very_large_tables_need_no_sort(spark, monkeypatch, dealt):
    monkeypatch.setattr(common, "ROWS_A_TASK", 5)
    monkeypatch.setattr(common, "UNSORTED_PARTITIONS", 9)
    assert largest_shuffle(dealt(read_cells(spark, data("sf0.001")))) == 9


def test_cells_are_grouped_without_hash_tables(spark):
    other = datetime(2024, 1, 6)
    landed = [  # made up for the test
        (1, 1, "A", "cashflow", AT, AT, 0, AT, "Free Cash", 2.0), (1, 1, "A", "cashflow", AT, AT, 0, AT, "Free Cash", 2.0),
        (1, 1, "A", "cashflow", AT, AT, 0, AT, "free cash", 5.0), (1, 1, "A", "cashflow", AT, AT, 1, AT, "free cash", float("nan")),
        (1, 1, "A", "cashflow", AT, AT, 1, other, "x", float("nan")), (1, 1, "A", "cashflow", AT, AT, 1, other, "y", -0.0),
        (2, 1, None, "cashflow", AT, AT, None, None, None, None), (2, 1, None, "cashflow", AT, AT, None, None, None, None),
    ]
    groups = cells.cell_groups(spark.createDataFrame(landed, LANDING_SCHEMAS["statement_cells"]))
    found = sorted((r.fetch_id, str(r.column_name), r.cells, r.pos, str(r.value)) for r in groups.collect())
    assert found == [(1, "free_cash", 3, 1, "5.0"), (1, "x", 1, 1, "None"), (1, "y", 1, 1, "0.0"), (2, "None", 1, None, "None")]
    assert "HashAggregate" not in groups._jdf.queryExecution().sparkPlan().toString()
