"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a query over the input tables registered as views under
their own names. The SQL is written for clarity, not speed (the as-of score
history, for one, joins every snapshot with every earlier period), so the
tests can check the Spark plans against an independent statement of the
result. Loads are stated as the rows they append, computed from the tables
as they were before the load.
"""

from __future__ import annotations

from fundlake.contracts import BALANCE, CASHFLOW, EQUITY_FIELDS, INCOME, StatementContract

UNIVERSE = "SELECT DISTINCT replace(symbol, chr(10), '') AS symbol FROM constituents"


def _ratio(num: str, den: str) -> str:
    n = f"CAST({num} AS DOUBLE)"
    d = f"CAST({den} AS DOUBLE)"
    return f"(CASE WHEN {d} <> 0 AND NOT isnan({d}) AND NOT isnan({n}) THEN {n} / {d} END)"


RATIOS = f"""
    {_ratio('working_capital', 'total_assets')} AS a,
    {_ratio('retained_earnings', 'total_assets')} AS b,
    {_ratio('ebit', 'total_assets')} AS c,
    {_ratio('marketcap', 'current_liabilities')} AS d,
    {_ratio('total_revenue', 'total_assets')} AS e"""

Z = "(1.2 * a + 1.4 * b + 3.3 * c + 0.6 * d + 1.0 * e)"

ZONE = """CASE WHEN alt_z <= 1.8 THEN 'In Distress' WHEN alt_z <= 3.0 THEN 'Gray Zone'
    WHEN alt_z > 3.0 THEN 'Safe Zone' END"""


def _altman_z(positive_only: bool) -> str:
    where = "WHERE alt_z > 0" if positive_only else ""
    return f"""
WITH bal AS (
    SELECT DISTINCT symbol, working_capital, total_assets, retained_earnings, current_liabilities
    FROM balance_sheet),
inc AS (SELECT DISTINCT symbol, ebit, total_revenue FROM income_sheet),
cur AS (
    SELECT symbol, shortname, marketcap, max(last_updated) AS last_updated
    FROM equity_info GROUP BY symbol, shortname, marketcap
    HAVING max(last_updated) = (SELECT max(last_updated) FROM equity_info)),
g AS (
    SELECT bal.symbol, cur.shortname, cur.last_updated, {RATIOS}
    FROM bal JOIN inc ON bal.symbol = inc.symbol JOIN cur ON bal.symbol = cur.symbol),
z AS (SELECT symbol, shortname, {Z} AS alt_z, last_updated FROM g)
SELECT symbol, shortname, alt_z, {ZONE} AS altz_rank, last_updated FROM z {where}
ORDER BY alt_z DESC NULLS FIRST
"""


ALTMAN_Z_SQL = _altman_z(True)
ALTMAN_Z_UNFILTERED_SQL = _altman_z(False)

LATEST_INPUTS = f"""
b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY last_updated DESC,
            working_capital DESC NULLS LAST, total_assets DESC NULLS LAST,
            retained_earnings DESC NULLS LAST, current_liabilities DESC NULLS LAST) AS rn
        FROM balance_sheet WHERE last_updated IS NOT NULL) WHERE rn = 1),
i AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY last_updated DESC,
            ebit DESC NULLS LAST, total_revenue DESC NULLS LAST) AS rn
        FROM income_sheet WHERE last_updated IS NOT NULL) WHERE rn = 1),
e AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol
            ORDER BY marketcap DESC NULLS LAST, shortname DESC NULLS LAST) AS rn
        FROM equity_info WHERE last_updated = (SELECT max(last_updated) FROM equity_info))
    WHERE rn = 1),
g AS (
    SELECT b.symbol, e.shortname, e.sector, e.last_updated,
        {_ratio('b.working_capital', 'b.total_assets')} AS a,
        {_ratio('b.retained_earnings', 'b.total_assets')} AS b,
        {_ratio('i.ebit', 'b.total_assets')} AS c,
        {_ratio('e.marketcap', 'b.current_liabilities')} AS d,
        {_ratio('i.total_revenue', 'b.total_assets')} AS e
    FROM b JOIN i ON b.symbol = i.symbol JOIN e ON b.symbol = e.symbol),
z AS (SELECT symbol, shortname, sector, last_updated, a, b, c, d, e, {Z} AS alt_z FROM g),
scored AS (SELECT *, {ZONE} AS altz_rank FROM z)"""

ALTMAN_Z_LATEST_SQL = f"""
WITH {LATEST_INPUTS}
SELECT symbol, shortname, alt_z, altz_rank, last_updated FROM scored WHERE alt_z > 0
ORDER BY alt_z DESC
"""

SCORE_DRIVERS_SQL = f"""
WITH {LATEST_INPUTS}
SELECT symbol, 1.2 * a AS wc_term, 1.4 * b AS re_term, 3.3 * c AS ebit_term,
    0.6 * d AS mcap_term, 1.0 * e AS sales_term, alt_z
FROM scored
"""

SECTOR_ZONE_COUNTS_SQL = f"""
WITH {LATEST_INPUTS}
SELECT sector, altz_rank, CAST(count(*) AS BIGINT) AS companies FROM scored WHERE alt_z > 0
GROUP BY sector, altz_rank
"""

TOP_SCORES_BY_SECTOR_SQL = f"""
WITH {LATEST_INPUTS},
ranked AS (
    SELECT sector, CAST(row_number() OVER (PARTITION BY sector ORDER BY alt_z DESC, symbol ASC) AS INT)
        AS position, symbol, shortname, alt_z
    FROM scored WHERE alt_z > 0)
SELECT * FROM ranked WHERE position <= 5
"""

BY_SNAPSHOT = """
snaps AS (
    SELECT symbol, last_updated AS snapshot_at, shortname, marketcap FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, last_updated
            ORDER BY marketcap DESC NULLS LAST, shortname DESC NULLS LAST) AS rn
        FROM equity_info WHERE last_updated IS NOT NULL) WHERE rn = 1),
bs AS (
    SELECT * FROM (
        SELECT s.symbol, s.snapshot_at, x.working_capital, x.total_assets, x.retained_earnings,
            x.current_liabilities,
            row_number() OVER (PARTITION BY s.symbol, s.snapshot_at ORDER BY x.last_updated DESC,
                x.working_capital DESC NULLS LAST, x.total_assets DESC NULLS LAST,
                x.retained_earnings DESC NULLS LAST, x.current_liabilities DESC NULLS LAST) AS rn
        FROM snaps s JOIN balance_sheet x ON x.symbol = s.symbol AND x.last_updated <= s.snapshot_at)
    WHERE rn = 1),
ic AS (
    SELECT * FROM (
        SELECT s.symbol, s.snapshot_at, x.ebit, x.total_revenue,
            row_number() OVER (PARTITION BY s.symbol, s.snapshot_at ORDER BY x.last_updated DESC,
                x.ebit DESC NULLS LAST, x.total_revenue DESC NULLS LAST) AS rn
        FROM snaps s JOIN income_sheet x ON x.symbol = s.symbol AND x.last_updated <= s.snapshot_at)
    WHERE rn = 1),
g AS (
    SELECT s.snapshot_at, s.symbol,
        {a} AS a, {b} AS b, {c} AS c, {d} AS d, {e} AS e
    FROM snaps s JOIN bs ON bs.symbol = s.symbol AND bs.snapshot_at = s.snapshot_at
    JOIN ic ON ic.symbol = s.symbol AND ic.snapshot_at = s.snapshot_at),
z AS (SELECT snapshot_at, symbol, {z} AS alt_z FROM g),
hist AS (SELECT snapshot_at, symbol, alt_z, {zone} AS altz_rank FROM z)""".format(
    a=_ratio("bs.working_capital", "bs.total_assets"),
    b=_ratio("bs.retained_earnings", "bs.total_assets"),
    c=_ratio("ic.ebit", "bs.total_assets"),
    d=_ratio("s.marketcap", "bs.current_liabilities"),
    e=_ratio("ic.total_revenue", "bs.total_assets"),
    z=Z,
    zone=ZONE,
)

ALTMAN_Z_BY_SNAPSHOT_SQL = f"""
WITH {BY_SNAPSHOT}
SELECT snapshot_at, symbol, alt_z, altz_rank FROM hist
"""

ZONE_CHANGES_SQL = f"""
WITH {BY_SNAPSHOT},
t2 AS (SELECT max(last_updated) AS t FROM equity_info),
t1 AS (SELECT max(last_updated) AS t FROM equity_info WHERE last_updated < (SELECT t FROM t2)),
p AS (SELECT * FROM hist WHERE snapshot_at = (SELECT t FROM t1) AND altz_rank IS NOT NULL),
c AS (SELECT * FROM hist WHERE snapshot_at = (SELECT t FROM t2) AND altz_rank IS NOT NULL)
SELECT p.symbol, p.altz_rank AS previous_rank, p.alt_z AS previous_z,
    c.altz_rank AS current_rank, c.alt_z AS current_z
FROM p JOIN c ON p.symbol = c.symbol WHERE p.altz_rank <> c.altz_rank
"""

BALANCE_VERSIONS_SQL = """
SELECT symbol, working_capital, total_assets, retained_earnings, current_liabilities,
    max(last_updated) AS last_updated
FROM balance_sheet GROUP BY ALL
"""

INCOME_VERSIONS_SQL = """
SELECT symbol, ebit, total_revenue, max(last_updated) AS last_updated FROM income_sheet GROUP BY ALL
"""

EQUITY_VERSIONS_SQL = """
SELECT symbol, shortname, marketcap, max(last_updated) AS last_updated FROM equity_info GROUP BY ALL
"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM equity_info WHERE last_updated = (SELECT max(last_updated) FROM equity_info)
"""


def _cells(statement: str | None) -> str:
    """CTEs over one statement kind's cells: ``named`` (distinct non-empty
    cells with column names), ``groups`` per (fetch, period, column),
    ``facts`` per fetch and ``newest`` per (statement, symbol)."""
    where = f"WHERE statement = '{statement}'" if statement else ""
    return f"""
cells AS (
    SELECT DISTINCT fetch_id, run_id, symbol, statement, fetched_at, pos, period, item, value
    FROM statement_cells {where}),
named AS (SELECT *, replace(lower(item), ' ', '_') AS column_name FROM cells WHERE item IS NOT NULL),
groups AS (
    SELECT fetch_id, period, column_name, count(*) AS n, max(pos) AS pos,
        max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value
    FROM named GROUP BY fetch_id, period, column_name),
collided AS (SELECT DISTINCT fetch_id FROM groups WHERE n >= 2),
fetches AS (
    SELECT fetch_id, run_id, symbol, statement, fetched_at, bool_or(item IS NULL) AS null_item,
        max(CASE WHEN pos = 0 THEN period END) AS first_period, max(period) AS newest_period
    FROM cells GROUP BY fetch_id, run_id, symbol, statement, fetched_at),
facts AS (
    SELECT f.*, (f.null_item OR c.fetch_id IS NOT NULL) AS empty
    FROM fetches f LEFT JOIN collided c ON f.fetch_id = c.fetch_id),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY statement, symbol
            ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
            count(*) OVER (PARTITION BY statement, symbol) AS fetches
        FROM facts) WHERE rn = 1)"""


def _pivot(columns: tuple[str, ...], alias: str = "g") -> str:
    return ",\n    ".join(
        f"CASE WHEN count(*) FILTER (WHERE {alias}.column_name = '{c}') > 0 "
        f"THEN max({alias}.value) FILTER (WHERE {alias}.column_name = '{c}') ELSE 0.0 END AS {c}"
        for c in columns
    )


def _status(contract: StatementContract, bootstrap: bool = False) -> str:
    unknown = "" if bootstrap else " OR m.symbol IS NULL"
    return f"""
universe AS ({UNIVERSE}),
marks AS (SELECT symbol, max(last_updated) AS mark FROM {contract.table} GROUP BY symbol),
status AS (
    SELECT u.symbol, n.fetch_id, n.empty, n.first_period, m.mark, m.symbol IS NOT NULL AS known,
        CASE WHEN n.fetch_id IS NULL OR n.empty{unknown} THEN 'missing'
             WHEN m.mark IS NOT NULL AND n.first_period <= m.mark THEN 'skipped'
             ELSE 'written' END AS status
    FROM universe u LEFT JOIN newest n ON u.symbol = n.symbol
    LEFT JOIN marks m ON u.symbol = m.symbol)"""


def load_sql(contract: StatementContract, mode: str = "incremental") -> str:
    """Rows one statement load appends."""
    cols = ", ".join(contract.columns)
    if mode == "backfill":
        chosen = """
chosen AS (
    SELECT s.symbol, s.fetch_id, p.period FROM status s
    JOIN (SELECT DISTINCT fetch_id, period FROM groups WHERE n = 1) p ON p.fetch_id = s.fetch_id
    WHERE s.known AND s.status <> 'missing' AND (s.mark IS NULL OR p.period > s.mark))"""
    else:
        chosen = """
chosen AS (SELECT symbol, fetch_id, first_period AS period FROM status WHERE status = 'written')"""
    return f"""
WITH {_cells(contract.statement)},
{_status(contract, bootstrap=(mode == 'bootstrap'))},
{chosen},
wide AS (
    SELECT c.symbol, c.period AS last_updated,
    {_pivot(contract.columns)}
    FROM chosen c LEFT JOIN groups g ON g.fetch_id = c.fetch_id AND g.period = c.period AND g.n = 1
    GROUP BY c.symbol, c.fetch_id, c.period)
SELECT symbol, last_updated, {cols} FROM wide
"""


def conformed_sql(contract: StatementContract) -> str:
    return f"""
WITH {_cells(contract.statement)},
periods AS (SELECT DISTINCT n.fetch_id, n.symbol, n.period FROM named n
    JOIN groups g ON g.fetch_id = n.fetch_id AND g.period = n.period AND g.column_name = n.column_name
    WHERE g.n = 1)
SELECT p.fetch_id, p.symbol, p.period AS last_updated,
    {_pivot(contract.columns)}
FROM periods p LEFT JOIN groups g ON g.fetch_id = p.fetch_id AND g.period = p.period AND g.n = 1
GROUP BY p.fetch_id, p.symbol, p.period
"""


LOAD_BALANCE_SHEET_SQL = load_sql(BALANCE)
LOAD_INCOME_SHEET_SQL = load_sql(INCOME)
LOAD_CASHFLOW_SQL = load_sql(CASHFLOW)
LOAD_BALANCE_BOOTSTRAP_SQL = load_sql(BALANCE, "bootstrap")
LOAD_INCOME_BOOTSTRAP_SQL = load_sql(INCOME, "bootstrap")
LOAD_CASHFLOW_BOOTSTRAP_SQL = load_sql(CASHFLOW, "bootstrap")
LOAD_BALANCE_BACKFILL_SQL = load_sql(BALANCE, "backfill")
LOAD_INCOME_BACKFILL_SQL = load_sql(INCOME, "backfill")
LOAD_CASHFLOW_BACKFILL_SQL = load_sql(CASHFLOW, "backfill")
CONFORMED_BALANCE_SQL = conformed_sql(BALANCE)
CONFORMED_INCOME_SQL = conformed_sql(INCOME)
CONFORMED_CASHFLOW_SQL = conformed_sql(CASHFLOW)


def _status_all() -> str:
    parts = []
    for c in (BALANCE, INCOME, CASHFLOW):
        parts.append(f"""
SELECT '{c.table}' AS dataset, u.symbol,
    CASE WHEN n.fetch_id IS NULL OR n.empty OR m.symbol IS NULL THEN 'missing'
         WHEN m.mark IS NOT NULL AND n.first_period <= m.mark THEN 'skipped'
         ELSE 'written' END AS status,
    CASE WHEN NOT n.empty THEN n.first_period END AS period, m.mark
FROM universe u
LEFT JOIN newest n ON u.symbol = n.symbol AND n.statement = '{c.statement}'
LEFT JOIN (SELECT symbol, max(last_updated) AS mark FROM {c.table} GROUP BY symbol) m
    ON u.symbol = m.symbol""")
    return "\nUNION ALL".join(parts)


STATEMENT_LOAD_STATUS_SQL = f"""
WITH {_cells(None)},
universe AS ({UNIVERSE})
{_status_all()}
"""

LOAD_REPORT_SQL = f"""
WITH {_cells(None)},
universe AS ({UNIVERSE}),
s AS ({_status_all()})
SELECT dataset,
    CAST(count(*) FILTER (WHERE status = 'written') AS BIGINT) AS submissions,
    CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped,
    CAST(count(*) FILTER (WHERE status = 'missing') AS BIGINT) AS missing
FROM s GROUP BY dataset
"""

NEWEST_PAYLOADS_SQL = f"""
WITH {_cells(None)}
SELECT statement, symbol, fetch_id, fetched_at, CAST(fetches AS BIGINT) AS fetches, empty FROM newest
"""

HIGH_WATER_MARKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, symbol, max(last_updated) AS mark, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {t} GROUP BY symbol"
    for t in ("balance_sheet", "income_sheet", "cashflow")
)

UNSEEN_SYMBOLS_SQL = f"WITH universe AS ({UNIVERSE})\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, symbol FROM universe "
    f"WHERE symbol NOT IN (SELECT symbol FROM {t} WHERE symbol IS NOT NULL)"
    for t in ("balance_sheet", "income_sheet", "cashflow")
)

DUPLICATE_STATEMENT_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dataset, symbol, last_updated, CAST(sum(n) AS BIGINT) AS rows,
    CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS n FROM {t} WHERE last_updated IS NOT NULL GROUP BY ALL)
GROUP BY symbol, last_updated HAVING sum(n) >= 2"""
    for t in ("balance_sheet", "income_sheet", "cashflow")
)

DEDUPE_BALANCE_HISTORY_SQL = "SELECT DISTINCT * FROM balance_sheet WHERE last_updated IS NOT NULL"

ORPHAN_ROWS_SQL = f"WITH universe AS ({UNIVERSE})\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, symbol, CAST(count(*) AS BIGINT) AS rows FROM {t} "
    f"WHERE symbol NOT IN (SELECT symbol FROM universe) GROUP BY symbol"
    for t in ("balance_sheet", "income_sheet", "cashflow", "equity_info")
)

PERIOD_GAPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dataset, symbol, gap_start, gap_end,
    CAST(greatest(floor(months / 3) - 1, 0) AS BIGINT) AS missing_quarters
FROM (
    SELECT symbol, lag(last_updated) OVER (PARTITION BY symbol ORDER BY last_updated) AS gap_start,
        last_updated AS gap_end,
        (year(last_updated) * 12 + month(last_updated))
          - (year(lag(last_updated) OVER (PARTITION BY symbol ORDER BY last_updated)) * 12
             + month(lag(last_updated) OVER (PARTITION BY symbol ORDER BY last_updated))) AS months
    FROM (SELECT DISTINCT symbol, last_updated FROM {t} WHERE last_updated IS NOT NULL))
WHERE gap_start IS NOT NULL AND months > 3"""
    for t in ("balance_sheet", "income_sheet", "cashflow")
)

STALE_STATEMENTS_SQL = f"""
WITH universe AS ({UNIVERSE}), as_of_run AS (SELECT max(started_at) AS t FROM load_runs)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS dataset, symbol, mark,
    CAST(floor(epoch_us((SELECT t FROM as_of_run) - mark) / 86400000000.0) AS BIGINT) AS days_old
FROM (SELECT symbol, max(last_updated) AS mark FROM {t}
      WHERE symbol IN (SELECT symbol FROM universe) GROUP BY symbol)
WHERE mark IS NULL OR mark < (SELECT t FROM as_of_run) - INTERVAL 200 DAY"""
    for t in ("balance_sheet", "income_sheet", "cashflow")
)

SNAPSHOT_GAPS_SQL = f"""
WITH universe AS ({UNIVERSE})
SELECT u.symbol, (SELECT max(last_updated) FROM equity_info e WHERE e.symbol = u.symbol) AS last_seen
FROM universe u
WHERE u.symbol NOT IN (SELECT symbol FROM equity_info
                       WHERE last_updated = (SELECT max(last_updated) FROM equity_info))
"""

MARKET_CAP_CHANGES_SQL = """
WITH t2 AS (SELECT max(last_updated) AS t FROM equity_info),
t1 AS (SELECT max(last_updated) AS t FROM equity_info WHERE last_updated < (SELECT t FROM t2)),
p AS (SELECT symbol, max(marketcap) AS m, count(*) AS n FROM equity_info
      WHERE last_updated = (SELECT t FROM t1) GROUP BY symbol),
c AS (SELECT symbol, max(marketcap) AS m, count(*) AS n FROM equity_info
      WHERE last_updated = (SELECT t FROM t2) GROUP BY symbol)
SELECT p.symbol, p.m AS previous_marketcap, c.m AS current_marketcap,
    CASE WHEN p.m <> 0 THEN CAST(c.m AS DOUBLE) / CAST(p.m AS DOUBLE) - 1 END AS change
FROM p JOIN c ON p.symbol = c.symbol
"""

LATEST_FUNDAMENTALS_SQL = f"""
WITH universe AS ({UNIVERSE}),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY last_updated DESC,
        working_capital DESC NULLS LAST, total_assets DESC NULLS LAST,
        retained_earnings DESC NULLS LAST, current_liabilities DESC NULLS LAST) AS rn
      FROM balance_sheet WHERE last_updated IS NOT NULL) WHERE rn = 1),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY last_updated DESC,
        ebit DESC NULLS LAST, total_revenue DESC NULLS LAST) AS rn
      FROM income_sheet WHERE last_updated IS NOT NULL) WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY last_updated DESC,
        operating_cash_flow DESC NULLS LAST, free_cash_flow DESC NULLS LAST) AS rn
      FROM cashflow WHERE last_updated IS NOT NULL) WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY last_updated DESC,
        marketcap DESC NULLS LAST, shortname DESC NULLS LAST) AS rn
      FROM equity_info WHERE last_updated IS NOT NULL) WHERE rn = 1)
SELECT u.symbol, b.last_updated AS balance_period, b.total_assets, b.working_capital,
    b.retained_earnings, b.current_liabilities, i.last_updated AS income_period, i.total_revenue,
    i.ebit, i.net_income, c.last_updated AS cashflow_period, c.operating_cash_flow,
    c.free_cash_flow, e.last_updated AS snapshot_at, e.shortname, e.sector, e.marketcap
FROM universe u LEFT JOIN b ON u.symbol = b.symbol LEFT JOIN i ON u.symbol = i.symbol
LEFT JOIN c ON u.symbol = c.symbol LEFT JOIN e ON u.symbol = e.symbol
"""

TTM_INCOME_SQL = """
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, last_updated
            ORDER BY total_revenue DESC NULLS LAST, ebit DESC NULLS LAST, net_income DESC NULLS LAST) AS rn
        FROM income_sheet WHERE last_updated IS NOT NULL) WHERE rn = 1)
SELECT a.symbol, a.last_updated,
    CASE WHEN count(b.total_revenue) = 4 THEN sum(b.total_revenue) END AS ttm_revenue,
    CASE WHEN count(b.ebit) = 4 THEN sum(b.ebit) END AS ttm_ebit,
    CASE WHEN count(b.net_income) = 4 THEN sum(b.net_income) END AS ttm_net_income
FROM p a JOIN p b ON a.symbol = b.symbol AND b.last_updated <= a.last_updated
    AND b.last_updated > a.last_updated - INTERVAL 12 MONTH
GROUP BY a.symbol, a.last_updated
HAVING count(*) = 4
"""

CLEAN_UNIVERSE_SQL = """
SELECT replace(symbol, chr(10), '') AS symbol, CAST(count(*) AS BIGINT) AS records
FROM constituents GROUP BY 1
"""

UNIVERSE_AUDIT_SQL = """
SELECT CAST((SELECT count(*) FROM constituents) AS BIGINT) AS raw_records,
    CAST((SELECT count(*) FROM constituents WHERE contains(symbol, chr(10))) AS BIGINT) AS with_newline,
    CAST((SELECT count(*) FROM constituents) - (SELECT count(*) FROM (SELECT DISTINCT * FROM constituents))
        AS BIGINT) AS exact_repeats,
    CAST((SELECT count(DISTINCT replace(symbol, chr(10), '')) FROM constituents) AS BIGINT) AS clean_symbols,
    CAST((SELECT count(*) FROM (SELECT replace(symbol, chr(10), '') FROM constituents GROUP BY 1
        HAVING count(*) >= 2)) AS BIGINT) AS multi_listed
"""

NORMALIZED_CELLS_SQL = f"""
WITH {_cells(None)}
SELECT n.fetch_id, n.run_id, n.symbol, n.statement, n.fetched_at, n.pos, n.period, n.column_name,
    CASE WHEN isnan(n.value) THEN NULL ELSE n.value END AS value
FROM named n JOIN groups g ON g.fetch_id = n.fetch_id AND g.period = n.period
    AND g.column_name = n.column_name
WHERE g.n = 1
"""

CELL_QUARANTINE_SQL = f"""
WITH {_cells(None)}
SELECT DISTINCT fetch_id, symbol, statement, CAST(NULL AS TIMESTAMP) AS period,
    CAST(NULL AS VARCHAR) AS column_name, 'empty_payload' AS reason, CAST(1 AS BIGINT) AS cells
FROM cells WHERE item IS NULL
UNION ALL
SELECT g.fetch_id, f.symbol, f.statement, g.period, g.column_name, 'name_collision',
    CAST(g.n AS BIGINT)
FROM groups g JOIN fetches f ON f.fetch_id = g.fetch_id WHERE g.n >= 2
"""

FETCH_PERIODS_SQL = """
WITH c AS (SELECT DISTINCT fetch_id, symbol, statement, pos, period FROM statement_cells
           WHERE item IS NOT NULL),
o AS (SELECT *, lag(period) OVER (PARTITION BY fetch_id ORDER BY pos, period) AS prev FROM c)
SELECT fetch_id, symbol, statement, max(CASE WHEN pos = 0 THEN period END) AS first_period,
    max(period) AS newest_period, CAST(count(DISTINCT period) AS BIGINT) AS periods,
    bool_and(prev IS NULL OR period < prev) AS newest_first
FROM o GROUP BY fetch_id, symbol, statement
"""

LINE_ITEM_CATALOG_SQL = """
WITH c AS (SELECT DISTINCT statement, fetch_id, item, replace(lower(item), ' ', '_') AS column_name
           FROM statement_cells WHERE item IS NOT NULL),
contract(statement, column_name) AS (VALUES {values})
SELECT c.statement, c.column_name, CAST(count(DISTINCT fetch_id) AS BIGINT) AS fetches,
    CAST(count(DISTINCT item) AS BIGINT) AS spellings,
    bool_or(k.column_name IS NOT NULL) AS in_contract
FROM c LEFT JOIN contract k ON k.statement = c.statement AND k.column_name = c.column_name
GROUP BY c.statement, c.column_name
""".format(values=", ".join(
    f"('{c.statement}', '{col}')" for c in (BALANCE, INCOME, CASHFLOW) for col in c.columns
))

CONTRACT_AUDIT_SQL = f"""
WITH {_cells(None)},
usable AS (SELECT g.*, f.statement FROM groups g JOIN fetches f ON f.fetch_id = g.fetch_id
           WHERE g.n = 1),
periods AS (SELECT statement, count(*) AS periods FROM (SELECT DISTINCT statement, fetch_id, period
            FROM usable) GROUP BY statement),
contract(statement, column_name) AS (VALUES {{values}}),
stats AS (SELECT statement, column_name, count(*) AS present,
    count(*) FILTER (WHERE value IS NULL) AS nulls, count(*) FILTER (WHERE value = 0) AS zeros
    FROM usable GROUP BY statement, column_name)
SELECT k.statement, k.column_name, CAST(coalesce(p.periods, 0) AS BIGINT) AS periods,
    CAST(coalesce(p.periods, 0) - coalesce(s.present, 0) AS BIGINT) AS absent,
    CAST(coalesce(s.nulls, 0) AS BIGINT) AS nulls, CAST(coalesce(s.zeros, 0) AS BIGINT) AS zeros
FROM contract k LEFT JOIN periods p ON p.statement = k.statement
LEFT JOIN stats s ON s.statement = k.statement AND s.column_name = k.column_name
""".format(values=", ".join(
    f"('{c.statement}', '{col}')" for c in (BALANCE, INCOME, CASHFLOW) for col in c.columns
))

FIRST_PROFILE_PER_RUN_SQL = """
SELECT run_id, symbol, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
    max(fetched_at) AS fetched_at, CAST(count(DISTINCT fetch_id) AS BIGINT) AS payloads
FROM profile_payloads GROUP BY run_id, symbol
"""

RUN_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM statement_cells),
p AS (SELECT DISTINCT * FROM profile_payloads),
land AS (
    SELECT c.run_id, c.fetch_id, c.symbol, c.landed_at, c.item IS NULL AS empty_row FROM c
    UNION ALL
    SELECT p.run_id, p.fetch_id, p.symbol, p.landed_at,
        CASE WHEN json_valid(p.payload) THEN json_type(p.payload) <> 'OBJECT' ELSE true END FROM p),
r AS (
    SELECT l.run_id, count(DISTINCT l.fetch_id) AS fetches, count(DISTINCT l.symbol) AS tickers,
        count(DISTINCT l.fetch_id) FILTER (WHERE l.empty_row) AS empty,
        count(DISTINCT l.fetch_id) FILTER (WHERE l.landed_at > lr.ended_at + INTERVAL 1 DAY) AS late,
        count(*) AS rows
    FROM land l JOIN load_runs lr ON lr.run_id = l.run_id GROUP BY l.run_id)
SELECT lr.run_id, lr.dataset, lr.status, CAST(coalesce(r.fetches, 0) AS BIGINT) AS fetches,
    CAST(coalesce(r.tickers, 0) AS BIGINT) AS tickers, CAST(coalesce(r.empty, 0) AS BIGINT) AS empty,
    CAST(coalesce(r.late, 0) AS BIGINT) AS late, CAST(coalesce(r.rows, 0) AS BIGINT) AS rows
FROM load_runs lr LEFT JOIN r ON r.run_id = lr.run_id
"""

LATE_FETCHES_SQL = """
WITH land AS (
    SELECT 'statement_cells' AS source, fetch_id, run_id, symbol, fetched_at, landed_at
    FROM statement_cells
    UNION ALL
    SELECT 'profile_payloads', fetch_id, run_id, symbol, fetched_at, landed_at FROM profile_payloads)
SELECT l.source, l.fetch_id, l.run_id, l.symbol, l.fetched_at, min(l.landed_at) AS landed_at
FROM land l LEFT JOIN load_runs r ON r.run_id = l.run_id
GROUP BY l.source, l.fetch_id, l.run_id, l.symbol, l.fetched_at
HAVING bool_or(l.landed_at > r.ended_at + INTERVAL 1 DAY)
"""

UPSERT_BALANCE_RESTATEMENTS_SQL = f"""
WITH {_cells(BALANCE.statement)},
periods AS (SELECT DISTINCT n.fetch_id, n.symbol, n.fetched_at, n.period FROM named n
    JOIN groups g ON g.fetch_id = n.fetch_id AND g.period = n.period AND g.column_name = n.column_name
    WHERE g.n = 1),
conf AS (
    SELECT p.fetch_id, p.symbol, p.fetched_at, p.period AS last_updated,
    {_pivot(BALANCE.columns)}
    FROM periods p LEFT JOIN groups g ON g.fetch_id = p.fetch_id AND g.period = p.period AND g.n = 1
    GROUP BY p.fetch_id, p.symbol, p.fetched_at, p.period),
fetched AS (
    SELECT * EXCLUDE (rn, fetch_id, fetched_at) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, last_updated
            ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM conf) WHERE rn = 1)
SELECT symbol, last_updated, {", ".join(BALANCE.columns)} FROM fetched
UNION ALL
SELECT DISTINCT * FROM balance_sheet b
WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.symbol = b.symbol AND f.last_updated = b.last_updated)
"""


def _restatement(contract: StatementContract) -> str:
    unpivot_s = "\n        UNION ALL ".join(
        f"SELECT symbol, last_updated, '{c}' AS column_name, {c} AS v FROM one_row" for c in contract.columns
    )
    unpivot_f = "\n        UNION ALL ".join(
        f"SELECT symbol, last_updated, '{c}' AS column_name, {c} AS v FROM fetched" for c in contract.columns
    )
    return f"""
SELECT * FROM (
WITH {_cells(contract.statement)},
periods AS (SELECT DISTINCT n.fetch_id, n.symbol, n.fetched_at, n.period FROM named n
    JOIN groups g ON g.fetch_id = n.fetch_id AND g.period = n.period AND g.column_name = n.column_name
    WHERE g.n = 1),
conf AS (
    SELECT p.fetch_id, p.symbol, p.fetched_at, p.period AS last_updated,
    {_pivot(contract.columns)}
    FROM periods p LEFT JOIN groups g ON g.fetch_id = p.fetch_id AND g.period = p.period AND g.n = 1
    GROUP BY p.fetch_id, p.symbol, p.fetched_at, p.period),
fetched AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, last_updated
        ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM conf) WHERE rn = 1),
d AS (SELECT DISTINCT * FROM {contract.table} WHERE last_updated IS NOT NULL),
one_row AS (SELECT * FROM d WHERE (symbol, last_updated) IN (
    SELECT (symbol, last_updated) FROM d GROUP BY symbol, last_updated HAVING count(*) = 1)),
s AS ({unpivot_s}),
f AS ({unpivot_f})
SELECT '{contract.table}' AS dataset, s.symbol, s.last_updated AS period, s.column_name,
    s.v AS stored_value, f.v AS fetched_value
FROM s JOIN f ON s.symbol = f.symbol AND s.last_updated = f.last_updated
    AND s.column_name = f.column_name
WHERE s.v IS DISTINCT FROM f.v)"""


RESTATEMENT_REPORT_SQL = "\nUNION ALL\n".join(_restatement(c) for c in (BALANCE, INCOME, CASHFLOW))

COVERAGE_MATRIX_SQL = f"""
WITH universe AS ({UNIVERSE}),
{_cells(None)}
SELECT u.symbol,
    u.symbol IN (SELECT symbol FROM balance_sheet) AS in_balance,
    u.symbol IN (SELECT symbol FROM income_sheet) AS in_income,
    u.symbol IN (SELECT symbol FROM cashflow) AS in_cashflow,
    u.symbol IN (SELECT symbol FROM equity_info
                 WHERE last_updated = (SELECT max(last_updated) FROM equity_info)) AS in_latest_snapshot,
    CAST((SELECT count(DISTINCT statement) FROM facts f WHERE f.symbol = u.symbol AND NOT f.empty)
        AS BIGINT) AS fetched_statements
FROM universe u
"""

# The streams' final results equal the batch ones over the whole tables.
STREAM_CELL_DEDUPE_SQL = "SELECT DISTINCT * FROM statement_cells"
STREAM_RUN_MONITOR_SQL = RUN_SUMMARY_SQL


def _profile_field(name: str, kind: str) -> str:
    key = f"list_filter(keys, lambda k: lower(k) = '{name}')[1]"
    text = f"json_extract_string(payload, '$.\"' || {key} || '\"')"
    if kind == "string":
        value, absent = text, "'0'"
    elif kind == "bigint":
        value, absent = f"TRY_CAST(TRY_CAST({text} AS DECIMAL(38, 6)) AS BIGINT)", "CAST(0 AS BIGINT)"
    else:
        value, absent = f"TRY_CAST({text} AS DOUBLE)", "0.0"
    return f"CASE WHEN {key} IS NULL THEN {absent} ELSE {value} END AS {name}"


SNAPSHOT_ROWS = f"""
universe AS ({UNIVERSE}),
runs AS (SELECT run_id, started_at FROM load_runs WHERE dataset = 'equity_info'),
listed AS (
    SELECT * FROM profile_payloads
    WHERE symbol IN (SELECT symbol FROM universe) AND run_id IN (SELECT run_id FROM runs)),
chosen AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, symbol
        ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM listed) WHERE rn = 1),
parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
    FROM chosen),
objects AS (SELECT *, json_keys(payload) AS keys FROM parsed WHERE is_object),
ok AS (SELECT * FROM objects WHERE len(keys) = len(list_distinct(list_transform(keys, lambda k: lower(k))))),
snapshot AS (
    SELECT o.run_id, o.symbol AS requested,
        coalesce(json_extract_string(payload,
            '$."' || list_filter(keys, lambda k: lower(k) = 'symbol')[1] || '"'), o.symbol) AS symbol,
        r.started_at AS last_updated,
        {", ".join(_profile_field(n, k) for n, k in EQUITY_FIELDS)}
    FROM ok o JOIN runs r ON r.run_id = o.run_id)"""

LOAD_EQUITY_INFO_SQL = f"""
WITH {SNAPSHOT_ROWS}
SELECT * EXCLUDE (run_id, requested) FROM snapshot
"""

STREAM_PROFILE_SNAPSHOTS_SQL = LOAD_EQUITY_INFO_SQL

SNAPSHOT_REPORT_SQL = f"""
WITH {SNAPSHOT_ROWS},
bad AS (
    SELECT DISTINCT fetch_id, run_id FROM profile_payloads p
    WHERE NOT (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
       OR (CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                THEN len(json_keys(payload)) <> len(list_distinct(list_transform(json_keys(payload), lambda k: lower(k))))
                ELSE false END))
SELECT r.run_id, r.started_at,
    CAST((SELECT count(*) FROM snapshot s WHERE s.run_id = r.run_id) AS BIGINT) AS submissions,
    CAST((SELECT count(*) FROM bad b WHERE b.run_id = r.run_id) AS BIGINT) AS quarantined,
    CAST((SELECT count(*) FROM universe) - (SELECT count(DISTINCT requested) FROM snapshot s
        WHERE s.run_id = r.run_id) AS BIGINT) AS missing
FROM runs r
"""

PROFILE_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT fetch_id, run_id, symbol, payload FROM profile_payloads),
p AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
      FROM d)
SELECT fetch_id, run_id, symbol, 'invalid_json' AS reason FROM p WHERE NOT is_object
UNION ALL
SELECT fetch_id, run_id, symbol, 'key_collision' FROM p
WHERE is_object AND len(json_keys(payload)) <> len(list_distinct(list_transform(json_keys(payload), lambda k: lower(k))))
"""

REFRESH_ALL_SQL = f"""
WITH {_cells(None)},
universe AS ({UNIVERSE}),
s AS ({_status_all()}),
statements AS (
    SELECT dataset,
        CAST(count(*) FILTER (WHERE status = 'written') AS BIGINT) AS submissions,
        CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped,
        CAST(count(*) FILTER (WHERE status = 'missing') AS BIGINT) AS missing
    FROM s GROUP BY dataset),
{SNAPSHOT_ROWS.replace("universe AS (" + UNIVERSE + "),", "", 1)}
SELECT * FROM statements
UNION ALL
SELECT 'equity_info', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT),
    CAST((SELECT count(*) FROM universe) - count(DISTINCT requested) AS BIGINT)
FROM snapshot
"""

TRANSPOSE_STATEMENTS_SQL = f"""
WITH {_cells(None)},
usable AS (SELECT g.*, f.symbol, f.statement FROM groups g JOIN fetches f ON f.fetch_id = g.fetch_id
           WHERE g.n = 1 AND g.column_name IS NOT NULL)
SELECT fetch_id, symbol, statement, max(pos) AS pos, period,
    map_from_entries(list(struct_pack(k := column_name, v := value))) AS items
FROM usable GROUP BY fetch_id, symbol, statement, period
"""

ALTMAN_Z_TTM_SQL = f"""
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, last_updated
            ORDER BY total_revenue DESC NULLS LAST, ebit DESC NULLS LAST, net_income DESC NULLS LAST) AS rn
        FROM income_sheet WHERE last_updated IS NOT NULL) WHERE rn = 1),
ttm_all AS (
    SELECT a.symbol, a.last_updated AS ttm_period,
        CASE WHEN count(b.total_revenue) = 4 THEN sum(b.total_revenue) END AS total_revenue,
        CASE WHEN count(b.ebit) = 4 THEN sum(b.ebit) END AS ebit
    FROM p a JOIN p b ON a.symbol = b.symbol AND b.last_updated <= a.last_updated
        AND b.last_updated > a.last_updated - INTERVAL 12 MONTH
    GROUP BY a.symbol, a.last_updated HAVING count(*) = 4),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ttm_period DESC) AS rn
      FROM ttm_all) WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY last_updated DESC,
        working_capital DESC NULLS LAST, total_assets DESC NULLS LAST,
        retained_earnings DESC NULLS LAST, current_liabilities DESC NULLS LAST) AS rn
      FROM balance_sheet WHERE last_updated IS NOT NULL) WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol
        ORDER BY marketcap DESC NULLS LAST, shortname DESC NULLS LAST) AS rn
      FROM equity_info WHERE last_updated = (SELECT max(last_updated) FROM equity_info)) WHERE rn = 1),
g AS (
    SELECT b.symbol, e.shortname, i.ttm_period, e.last_updated,
        {_ratio('b.working_capital', 'b.total_assets')} AS a,
        {_ratio('b.retained_earnings', 'b.total_assets')} AS b,
        {_ratio('i.ebit', 'b.total_assets')} AS c,
        {_ratio('e.marketcap', 'b.current_liabilities')} AS d,
        {_ratio('i.total_revenue', 'b.total_assets')} AS e
    FROM b JOIN i ON b.symbol = i.symbol JOIN e ON b.symbol = e.symbol),
z AS (SELECT symbol, shortname, {Z} AS alt_z, ttm_period, last_updated FROM g)
SELECT symbol, shortname, alt_z, {ZONE} AS altz_rank, ttm_period, last_updated FROM z
"""

# The by-date load takes each fetch's latest period where the others take position 0.
LOAD_BALANCE_BY_DATE_SQL = load_sql(BALANCE).replace(
    "max(CASE WHEN pos = 0 THEN period END) AS first_period", "max(period) AS first_period"
)

VALID_PROFILES = """
d AS (SELECT DISTINCT fetch_id, run_id, symbol, payload FROM profile_payloads),
obj AS (
    SELECT * FROM d
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
ok AS (
    SELECT * FROM obj
    WHERE len(json_keys(payload)) = len(list_distinct(list_transform(json_keys(payload), lambda k: lower(k)))))"""

FLATTEN_PROFILES_SQL = f"""
WITH {VALID_PROFILES},
t AS (SELECT ok.fetch_id, ok.symbol, ok.payload, j.* FROM ok, json_tree(ok.payload) AS j)
SELECT fetch_id, symbol, lower(substr(fullkey, 3)) AS key,
    CASE WHEN type = 'NULL' THEN CAST(NULL AS VARCHAR)
         WHEN type = 'VARCHAR' THEN CAST(json_extract_string(payload, fullkey) AS VARCHAR)
         WHEN type = 'ARRAY' THEN CAST(value AS VARCHAR)
         ELSE CAST(atom AS VARCHAR) END AS value
FROM t
WHERE type <> 'OBJECT' AND fullkey <> '$' AND NOT contains(path, '[')
"""

PROFILE_CONTRACT_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT fetch_id, payload FROM profile_payloads),
obj AS (
    SELECT * FROM d
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
fields(field) AS (VALUES {", ".join(f"('{n}')" for n, _ in EQUITY_FIELDS)}),
entries AS (
    SELECT o.fetch_id, k AS key, lower(k) AS field,
        json_type(o.payload, '$."' || k || '"') = 'NULL' AS is_null
    FROM obj o, unnest(json_keys(o.payload)) AS u(k)),
spellings AS (SELECT field, key, count(*) AS n FROM entries GROUP BY field, key),
common AS (SELECT field, arg_max(key, (n, key)) AS common_key FROM spellings GROUP BY field),
per_doc AS (
    SELECT e.field, e.fetch_id, bool_or(e.is_null) AS is_null, bool_or(e.key <> c.common_key) AS recased
    FROM entries e JOIN common c ON c.field = e.field GROUP BY e.field, e.fetch_id)
SELECT f.field, CAST((SELECT count(*) FROM obj) AS BIGINT) AS payloads,
    CAST((SELECT count(*) FROM obj) - count(p.fetch_id) AS BIGINT) AS absent,
    CAST(count(*) FILTER (WHERE p.is_null) AS BIGINT) AS nulls,
    CAST(count(*) FILTER (WHERE p.recased) AS BIGINT) AS recased
FROM fields f LEFT JOIN per_doc p ON p.field = f.field
GROUP BY f.field
"""


def replay_sql(contract: StatementContract) -> str:
    """Rows a replay of every load run appends: a run writes a known listed
    ticker's first period when it is after both the stored mark and every
    first period written or seen (usable) in earlier runs."""
    cols = ", ".join(contract.columns)
    return f"""
WITH runs AS (SELECT run_id, started_at FROM load_runs WHERE dataset = '{contract.table}'),
{_cells(contract.statement).replace("FROM statement_cells WHERE", "FROM statement_cells WHERE run_id IN (SELECT run_id FROM runs) AND", 1)},
universe AS ({UNIVERSE}),
marks AS (SELECT symbol, max(last_updated) AS mark FROM {contract.table} GROUP BY symbol),
per_run AS (
    SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY f.run_id, f.symbol
        ORDER BY f.fetched_at DESC, f.fetch_id DESC) AS rn FROM facts f) WHERE rn = 1),
seq AS (
    SELECT p.*, r.started_at, m.mark,
        max(CASE WHEN NOT p.empty THEN p.first_period END) OVER (PARTITION BY p.symbol
            ORDER BY r.started_at, p.run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM per_run p JOIN runs r ON r.run_id = p.run_id JOIN marks m ON m.symbol = p.symbol
    WHERE p.symbol IN (SELECT symbol FROM universe)),
chosen AS (
    SELECT run_id, symbol, fetch_id, first_period AS period FROM seq
    WHERE NOT empty AND (greatest(mark, earlier) IS NULL OR first_period > greatest(mark, earlier))),
wide AS (
    SELECT c.run_id, c.symbol, c.period AS last_updated,
    {_pivot(contract.columns)}
    FROM chosen c LEFT JOIN groups g ON g.fetch_id = c.fetch_id AND g.period = c.period AND g.n = 1
    GROUP BY c.run_id, c.symbol, c.fetch_id, c.period)
SELECT run_id, symbol, last_updated, {cols} FROM wide
"""


REPLAY_BALANCE_RUNS_SQL = replay_sql(BALANCE)
REPLAY_INCOME_RUNS_SQL = replay_sql(INCOME)
REPLAY_CASHFLOW_RUNS_SQL = replay_sql(CASHFLOW)

STREAM_BALANCE_LOAD_SQL = f"""
WITH {_cells(BALANCE.statement)},
universe AS ({UNIVERSE}),
marks AS (SELECT symbol, max(last_updated) AS mark FROM balance_sheet GROUP BY symbol),
landed AS (SELECT fetch_id, min(landed_at) AS first_landing FROM statement_cells GROUP BY fetch_id),
usable AS (
    SELECT f.fetch_id, f.symbol, f.first_period, l.first_landing, m.mark FROM facts f
    JOIN landed l ON l.fetch_id = f.fetch_id JOIN marks m ON m.symbol = f.symbol
    WHERE NOT f.empty AND f.first_period IS NOT NULL AND f.symbol IN (SELECT symbol FROM universe)),
seq AS (
    SELECT *, max(first_period) OVER (PARTITION BY symbol ORDER BY first_landing, fetch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM usable),
chosen AS (
    SELECT symbol, fetch_id, first_period AS period FROM seq
    WHERE greatest(mark, earlier) IS NULL OR first_period > greatest(mark, earlier)),
wide AS (
    SELECT c.fetch_id, c.symbol, c.period AS last_updated,
    {_pivot(BALANCE.columns)}
    FROM chosen c LEFT JOIN groups g ON g.fetch_id = c.fetch_id AND g.period = c.period AND g.n = 1
    GROUP BY c.fetch_id, c.symbol, c.period)
SELECT fetch_id, symbol, last_updated, {", ".join(BALANCE.columns)} FROM wide
"""
