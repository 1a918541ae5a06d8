"""Reference SQL (DuckDB dialect) stating what the jobs on item histories,
reported figures, overdue statements and the score table return, in the manner of
:mod:`fundlake.plans.reference_sql`."""

from __future__ import annotations

from fundlake.contracts import STATEMENTS, StatementContract
from fundlake.plans.reference_sql import (
    ALTMAN_Z_SQL,
    LOAD_BALANCE_SHEET_SQL,
    LOAD_EQUITY_INFO_SQL,
    LOAD_INCOME_SHEET_SQL,
    NORMALIZED_CELLS_SQL,
    UNIVERSE,
)
from fundlake.plans.strength_sql import _fetched, _over


def _listed_items(contract: StatementContract) -> str:
    items = ", ".join(f"{{'column_name': '{c}', 'value': {c}}}" for c in contract.columns)
    return f"""SELECT '{contract.statement}' AS statement, symbol, last_updated AS period, known_at, fetched_at, fetch_id,
        [{items}] AS items FROM {_fetched(contract)}"""


ITEM_HISTORY_SQL = f"""
WITH fetched AS ({" UNION ALL ".join(map(_listed_items, STATEMENTS))}),
moments AS (SELECT DISTINCT statement, symbol, period, known_at AS known_from FROM fetched),
newest AS (
    SELECT m.*, f.items FROM moments m JOIN fetched f ON f.statement = m.statement AND f.symbol = m.symbol
        AND f.period = m.period AND f.known_at <= m.known_from
    QUALIFY row_number() OVER (PARTITION BY m.statement, m.symbol, m.period, m.known_from
        ORDER BY f.fetched_at DESC, f.fetch_id DESC) = 1),
entries AS (SELECT statement, symbol, period, known_from, unnest(items) AS item FROM newest),
values_then AS (
    SELECT *, row_number() OVER w AS n, lag(item.value) OVER w AS last FROM entries
    WINDOW w AS (PARTITION BY statement, symbol, period, item.column_name ORDER BY known_from)),
changed AS (
    SELECT statement, symbol, period, item.column_name AS column_name, item.value AS value, known_from
    FROM values_then WHERE n = 1 OR item.value IS DISTINCT FROM last)
SELECT *, lead(known_from) OVER (PARTITION BY statement, symbol, period, column_name ORDER BY known_from) AS known_to
FROM changed
"""

VALUE_OUTLIERS_SQL = f"""
WITH figures AS (
    SELECT * FROM ({NORMALIZED_CELLS_SQL}) WHERE isfinite(value) AND period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY statement, symbol, column_name, period
        ORDER BY fetched_at DESC, fetch_id DESC) = 1),
usual AS (
    SELECT *, median(value) OVER item AS usual, count(*) OVER item AS periods FROM figures
    WINDOW item AS (PARTITION BY statement, symbol, column_name)),
spread AS (
    SELECT *, median(abs(value - usual)) OVER (PARTITION BY statement, symbol, column_name) AS spread FROM usual)
SELECT statement, symbol, period, column_name, value, usual, spread
FROM spread WHERE periods >= 5 AND abs(value - usual) > 20 * spread
"""


def _items(statement: str, *columns: str) -> str:
    picked = ", ".join(f"max(value) FILTER (WHERE column_name = '{c}') AS {c}" for c in columns)
    return f"""(
    SELECT symbol, period, {picked} FROM normalized WHERE statement = '{statement}' AND period IS NOT NULL
    GROUP BY symbol, period, fetch_id, fetched_at
    QUALIFY row_number() OVER (PARTITION BY symbol, period ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""


BENEISH_M_SCORE_SQL = f"""
WITH normalized AS ({NORMALIZED_CELLS_SQL}),
shared AS (
    SELECT b.symbol, b.period, total_revenue, {_over('receivables', 'total_revenue')} AS r,
        {_over('gross_profit', 'total_revenue')} AS g,
        1 - {_over('(working_capital + current_liabilities + net_ppe)', 'total_assets')} AS q,
        {_over('depreciation', '(depreciation + net_ppe)')} AS d
    FROM {_items('balance_sheet', 'receivables', 'working_capital', 'current_liabilities', 'net_ppe', 'total_assets')} b
    JOIN {_items('income_stmt', 'total_revenue', 'gross_profit')} i ON i.symbol = b.symbol AND i.period = b.period
    JOIN {_items('cashflow', 'depreciation')} c ON c.symbol = b.symbol AND c.period = b.period),
latest AS (SELECT * FROM shared QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY period DESC) = 1),
indices AS (
    SELECT n.symbol, n.period, o.period AS year_ago, {_over('n.r', 'o.r')} AS dsri, {_over('o.g', 'n.g')} AS gmi,
        {_over('n.q', 'o.q')} AS aqi, {_over('n.total_revenue', 'o.total_revenue')} AS sgi, {_over('o.d', 'n.d')} AS depi
    FROM latest n LEFT JOIN shared o ON o.symbol = n.symbol
        AND date_trunc('month', o.period) = date_trunc('month', n.period) - INTERVAL 1 YEAR
    QUALIFY row_number() OVER (PARTITION BY n.symbol ORDER BY o.period DESC NULLS LAST) = 1),
scored AS (
    SELECT *, -6.065 + 0.823 * dsri + 0.906 * gmi + 0.593 * aqi + 0.717 * sgi + 0.107 * depi AS m_score FROM indices)
SELECT *, m_score > -2.22 AS suspect FROM scored
"""

_TOTALS = """count(*) AS companies, sum(total_revenue) AS total_revenue, sum(net_income) AS net_income,
    count(before) AS matched,
    sum(total_revenue) FILTER (WHERE before IS NOT NULL) / nullif(sum(before), 0) - 1 AS revenue_growth"""

SECTOR_RESULTS_SQL = f"""
WITH sectors AS (SELECT replace(symbol, chr(10), '') AS symbol, min(sector) AS sector FROM constituents GROUP BY 1),
dated AS (
    SELECT symbol, last_updated, total_revenue, net_income FROM income_sheet WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, last_updated
        ORDER BY total_revenue DESC NULLS LAST, ebit DESC NULLS LAST, net_income DESC NULLS LAST) = 1),
quarters AS (
    SELECT *, CAST(date_trunc('quarter', last_updated) AS DATE) AS quarter FROM dated
    WHERE total_revenue <> 0 AND net_income <> 0 AND NOT isnan(total_revenue) AND NOT isnan(net_income)
    QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('quarter', last_updated) ORDER BY last_updated DESC) = 1),
grown AS (
    SELECT s.sector, n.*, o.total_revenue AS before FROM quarters n JOIN sectors s ON s.symbol = n.symbol
    LEFT JOIN quarters o ON o.symbol = n.symbol AND o.quarter = n.quarter - INTERVAL 1 YEAR)
SELECT 'sector' AS scope, sector, quarter, {_TOTALS} FROM grown GROUP BY sector, quarter
UNION ALL
SELECT 'index', NULL, quarter, {_TOTALS} FROM grown GROUP BY quarter
"""

OVERDUE_STATEMENTS_SQL = f"""
WITH landed AS (
    SELECT statement, symbol, landed_at AS arrived_at, max(period) AS period,
        landed_at + INTERVAL 200 DAY AS overdue_at
    FROM statement_cells JOIN ({UNIVERSE}) USING (symbol) WHERE item IS NOT NULL AND period IS NOT NULL
    GROUP BY statement, symbol, landed_at),
arrivals AS (
    SELECT * FROM landed a WHERE NOT EXISTS (
        SELECT 1 FROM landed b WHERE b.statement = a.statement AND b.symbol = a.symbol
            AND b.arrived_at < a.arrived_at AND b.period >= a.period))
SELECT statement, symbol, period, arrived_at, overdue_at FROM arrivals a
WHERE overdue_at < (SELECT max(landed_at) FROM statement_cells) AND NOT EXISTS (
    SELECT 1 FROM arrivals b WHERE b.statement = a.statement AND b.symbol = a.symbol
        AND b.arrived_at > a.arrived_at AND b.arrived_at <= a.overdue_at)
"""

INCREMENTAL_SCORES_SQL = f"""
WITH all_balance AS (SELECT * FROM balance_sheet UNION ALL ({LOAD_BALANCE_SHEET_SQL})),
all_income AS (SELECT * FROM income_sheet UNION ALL ({LOAD_INCOME_SHEET_SQL})),
all_equity AS (SELECT * FROM equity_info UNION ALL ({LOAD_EQUITY_INFO_SQL}))
SELECT * FROM ({
    ALTMAN_Z_SQL.replace("FROM balance_sheet", "FROM all_balance")
    .replace("FROM income_sheet", "FROM all_income").replace("FROM equity_info", "FROM all_equity")})
"""
