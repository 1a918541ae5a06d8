"""Reading landings in other formats, the table store, and SQL over views."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import Row

from fundlake.contracts import BALANCE, LANDING_SCHEMAS
from fundlake.operators.universe import universe
from fundlake.sources.landing import read_constituents, read_profiles, register_views
from fundlake.sources.store import CatalogStore, TableStore


def test_csv_constituents_keep_newlines_inside_symbols(spark):
    folder = tempfile.mkdtemp(prefix="fundlake-csv-")
    # Made-up scraped records: one symbol carries a newline inside quotes.
    with open(os.path.join(folder, "constituents.csv"), "w") as f:
        f.write("symbol,company,sector,industry,headquarters\n")
        f.write('"AB\nCD3",Alpha Co,Tech,Software,Town\n')
        f.write("BRK.B,Beta Co,Finance,Insurance,City\n")
    df = read_constituents(spark, folder, fmt="csv")
    assert sorted(r.symbol for r in df.collect()) == ["AB\nCD3", "BRK.B"]
    assert sorted(r.symbol for r in universe(df).collect()) == ["ABCD3", "BRK.B"]


def test_json_profile_landing(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="fundlake-json-"), "profile_payloads")
    os.makedirs(folder)
    row = {"fetch_id": 1, "run_id": 2, "symbol": "AAA", "fetched_at": "2024-01-01T08:00:00",
           "landed_at": "2024-01-01T08:01:00", "payload": json.dumps({"marketCap": 5})}
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write(json.dumps(row) + "\n")
    got = read_profiles(spark, os.path.dirname(folder), fmt="json").collect()
    assert got[0].fetched_at == datetime(2024, 1, 1, 8) and json.loads(got[0].payload) == {"marketCap": 5}


def test_store_appends_and_stores_nan_as_null(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="fundlake-store-"))
    assert store.read(BALANCE.table).count() == 0
    values = [float("nan")] + [1.0] * (len(BALANCE.columns) - 1)
    rows = spark.createDataFrame([("AAA", datetime(2023, 9, 30), *values)], BALANCE.schema)
    store.append(rows, BALANCE.table)
    store.append(rows, BALANCE.table)
    back = store.read(BALANCE.table).collect()
    assert len(back) == 2 and all(r[BALANCE.columns[0]] is None for r in back)
    assert store.read(BALANCE.table).schema == BALANCE.schema


def test_sql_over_registered_views(spark):
    root = tempfile.mkdtemp(prefix="fundlake-views-")
    store = TableStore(spark, root)
    store.append(spark.createDataFrame([Row(symbol="AAA", last_updated=datetime(2023, 9, 30),
                                            **{c: 2.0 for c in BALANCE.columns})], BALANCE.schema), BALANCE.table)
    for name, schema in LANDING_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, name))
    for name in ("income_sheet", "cashflow", "equity_info"):
        store.append(spark.createDataFrame([], store.read(name).schema), name)
    register_views(spark, root)
    got = spark.sql("SELECT symbol, total_assets / working_capital AS r FROM balance_sheet").collect()
    assert [(r.symbol, r.r) for r in got] == [("AAA", 1.0)]


def test_catalog_store_round_trip_and_load(spark):
    store = CatalogStore(spark)
    assert store.read(BALANCE.table).count() == 0
    values = [2.0] * len(BALANCE.columns)
    rows = spark.createDataFrame([("AAA", datetime(2023, 6, 30), *values)], BALANCE.schema)
    store.append(rows, BALANCE.table)
    assert store.read(BALANCE.table).schema == BALANCE.schema
    # A load appends to catalog tables exactly as to files.
    at = datetime(2024, 1, 2)
    cells = spark.createDataFrame(
        [(1, 1, "AAA", "balance_sheet", at, at, 0, datetime(2023, 9, 30), "Total Assets", 5.0)],
        LANDING_SCHEMAS["statement_cells"],
    )
    u = spark.createDataFrame([("AAA",)], "symbol string")
    from fundlake.plans.loads import run_statement_load

    out = run_statement_load(u, cells, store, BALANCE)
    assert [(r.symbol, r.total_assets) for r in out.rows.collect()] == [("AAA", 5.0)]
    assert store.read(BALANCE.table).count() == 2
    again = run_statement_load(u, cells, store, BALANCE)
    assert again.rows.count() == 0
