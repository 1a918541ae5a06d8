"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb

def data(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, ...) or the odd-rows folder under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


TABLES = (
    "constituents", "statement_cells", "profile_payloads", "load_runs",
    "balance_sheet", "income_sheet", "cashflow", "equity_info",
)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}") + 0.0)  # -0.0 equals 0.0
    if isinstance(v, datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return False


def diff_rows(spark_rows: list[tuple], duck_rows: list[tuple]) -> str | None:
    """None when the multisets agree (floats to ~1e-9 relative), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        only_a = [r for r in a if r not in b][:3]
        only_b = [r for r in b if r not in a][:3]
        return f"row counts differ: spark={len(a)} duckdb={len(b)}; spark only {only_a}; duckdb only {only_b}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return f"rows differ: spark={ra} duckdb={rb}"
    return None
