"""Archived payloads give the same cells as the landed table."""

import json
import zipfile

from comparison import data, diff_rows
from pyspark.sql import functions as F

from fundlake.contracts import BALANCE
from fundlake.operators.universe import universe
from fundlake.plans.loads import run_statement_load
from fundlake.sources.archives import archive_quarantine, archived_cells, read_archives
from fundlake.sources.landing import read_cells, read_constituents
from fundlake.sources.store import trial_store


def document(rows):
    """One fetch as the archives hold it."""
    fetch = {k: str(v).replace(" ", "T") if k.endswith("_at") else v for k, v in rows[0].asDict().items()
             if k in ("fetch_id", "run_id", "symbol", "statement", "fetched_at", "landed_at")}
    periods = {}
    for r in sorted((r for r in rows if r.item is not None), key=lambda r: r.pos):
        periods.setdefault(r.pos, {"period": str(r.period).replace(" ", "T"), "items": {}})["items"][r.item] = r.value
    return fetch | {"periods": [periods.get(i, {"items": {}}) for i in range(max(periods, default=-1) + 1)]}


def test_archives_equal_the_landed_cells(spark, tmp_path):
    root = data("sf0.001")
    landed = read_cells(spark, root).where("statement = 'balance_sheet'")
    landed = landed.join(landed.groupBy("fetch_id").agg(F.min("landed_at").alias("landed_at")), ["fetch_id", "landed_at"]).distinct()
    fetches = {}
    for r in landed.collect():
        fetches.setdefault(r.fetch_id, []).append(r)
    for part in range(3):
        (tmp_path / f"day{part}").mkdir()
        with zipfile.ZipFile(tmp_path / f"day{part}" / "fetched.zip", "w", zipfile.ZIP_DEFLATED) as z:
            for fetch_id, rows in fetches.items():
                if fetch_id % 3 == part:
                    z.writestr(f"{fetch_id}.json", json.dumps(document(rows)))
            z.writestr("broken.json", '{"fetch_id": ')  # made up for the test
    archives = read_archives(spark, str(tmp_path))
    cells = archived_cells(archives)
    columns = landed.select(cells.columns).columns
    assert diff_rows([tuple(r) for r in cells.collect()], [tuple(r) for r in landed.select(*columns).collect()]) is None
    assert sorted(r.member for r in archive_quarantine(archives).collect()) == ["broken.json"] * 3
    listed = universe(read_constituents(spark, root))
    loaded = [
        sorted(map(str, run_statement_load(listed, c, trial_store(spark, root, "archives"), BALANCE).rows.collect()))
        for c in (cells, landed)
    ]
    assert loaded[0] == loaded[1] != []
