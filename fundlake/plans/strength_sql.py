"""Reference SQL (DuckDB dialect) stating what the strength tests return, in
the manner of :mod:`fundlake.plans.reference_sql`."""

from __future__ import annotations

from fundlake.contracts import BALANCE, CASHFLOW, INCOME, StatementContract
from fundlake.operators.strength import PANEL
from fundlake.plans.reference_sql import BY_SNAPSHOT, LATEST_INPUTS, UNIVERSE, Z, conformed_sql

PAIRS = """
times AS (SELECT DISTINCT last_updated AS t FROM equity_info WHERE last_updated IS NOT NULL),
pairs AS (SELECT a.t AS from_at, min(b.t) AS to_at FROM times a JOIN times b ON b.t > a.t GROUP BY a.t)"""

ZONE_TRANSITIONS_SQL = f"""
WITH {BY_SNAPSHOT},
{PAIRS}
SELECT p.from_at, p.to_at, x.altz_rank AS from_rank, y.altz_rank AS to_rank, count(*) AS companies
FROM pairs p JOIN hist x ON x.snapshot_at = p.from_at JOIN hist y ON y.snapshot_at = p.to_at AND y.symbol = x.symbol
WHERE x.altz_rank IS NOT NULL AND y.altz_rank IS NOT NULL
GROUP BY ALL
"""

ZONE_RETURNS_SQL = f"""
WITH {BY_SNAPSHOT},
{PAIRS},
caps AS (
    SELECT symbol, last_updated AS t, CAST(max(marketcap) AS DOUBLE) AS cap FROM equity_info
    GROUP BY symbol, last_updated HAVING max(marketcap) <> 0),
moves AS (
    SELECT p.from_at, p.to_at, h.altz_rank, y.cap / x.cap - 1 AS change
    FROM pairs p JOIN hist h ON h.snapshot_at = p.from_at AND h.altz_rank IS NOT NULL
    JOIN caps x ON x.t = p.from_at AND x.symbol = h.symbol
    JOIN caps y ON y.t = p.to_at AND y.symbol = h.symbol)
SELECT from_at, to_at, altz_rank, count(*) AS companies, avg(change) AS mean_change,
    count(*) FILTER (WHERE change < 0) AS losers
FROM moves GROUP BY from_at, to_at, altz_rank
"""


def _blame(name: str, side: str, zero: bool = False) -> str:
    value = f"CAST({side}.{name} AS DOUBLE)"
    return f"CASE WHEN {value} IS NULL OR isnan({value}){f' OR {value} = 0' if zero else ''} THEN '{name}' END"


UNSCORED_COMPANIES_SQL = f"""
WITH {LATEST_INPUTS},
universe AS ({UNIVERSE}),
judged AS (
    SELECT u.symbol, s.alt_z,
        CASE WHEN e.symbol IS NULL THEN 'no_snapshot' WHEN b.symbol IS NULL THEN 'no_balance'
             WHEN i.symbol IS NULL THEN 'no_income' WHEN s.alt_z IS NULL THEN 'missing_input'
             WHEN s.alt_z <= 0 THEN 'not_positive' END AS reason,
        [{_blame('current_liabilities', 'b', True)}, {_blame('ebit', 'i')}, {_blame('marketcap', 'e')},
         {_blame('retained_earnings', 'b')}, {_blame('total_assets', 'b', True)}, {_blame('total_revenue', 'i')},
         {_blame('working_capital', 'b')}] AS blamed
    FROM universe u LEFT JOIN e ON e.symbol = u.symbol LEFT JOIN b ON b.symbol = u.symbol
    LEFT JOIN i ON i.symbol = u.symbol LEFT JOIN scored s ON s.symbol = u.symbol)
SELECT symbol, reason,
    CASE WHEN reason = 'missing_input' THEN list_filter(blamed, lambda x: x IS NOT NULL) ELSE [] END AS missing_inputs,
    CASE WHEN reason = 'not_positive' THEN alt_z END AS alt_z
FROM judged WHERE reason IS NOT NULL
"""


def _fetched(contract: StatementContract) -> str:
    """Every conformed row with its fetch's times."""
    return f"""(
    SELECT c.*, f.fetched_at, f.known_at FROM ({conformed_sql(contract)}) c JOIN (
        SELECT fetch_id, max(fetched_at) AS fetched_at, min(landed_at) AS known_at
        FROM statement_cells GROUP BY fetch_id) f ON f.fetch_id = c.fetch_id
    WHERE c.last_updated IS NOT NULL)"""


def _newest(contract: StatementContract) -> str:
    return f"""(
    SELECT * FROM {_fetched(contract)} QUALIFY row_number() OVER (
        PARTITION BY symbol, last_updated ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""


def _over(top: str, bottom: str) -> str:
    return f"(CASE WHEN {bottom} <> 0 THEN CAST({top} AS DOUBLE) / {bottom} END)"


def _value(name: str, new: str, old: str) -> str:
    return f"CASE WHEN {new}.symbol IS NULL THEN {old}.{name} ELSE {new}.{name} END"


_RESTATED = {
    **{c: _value(c, "nb", "b") for c in ("working_capital", "total_assets", "retained_earnings", "current_liabilities")},
    **{c: _value(c, "ni", "i") for c in ("ebit", "total_revenue")},
}

RESTATED_SCORES_SQL = f"""
WITH {LATEST_INPUTS},
inputs AS (
    SELECT s.symbol, b.last_updated AS balance_period, i.last_updated AS income_period, s.alt_z AS stored_z,
        s.altz_rank AS stored_rank, e.marketcap, {", ".join(f"{v} AS {k}" for k, v in _RESTATED.items())}
    FROM scored s JOIN b ON b.symbol = s.symbol JOIN i ON i.symbol = s.symbol JOIN e ON e.symbol = s.symbol
    LEFT JOIN {_newest(BALANCE)} nb ON nb.symbol = b.symbol AND nb.last_updated = b.last_updated
    LEFT JOIN {_newest(INCOME)} ni ON ni.symbol = i.symbol AND ni.last_updated = i.last_updated),
ratios AS (
    SELECT *, {_over('working_capital', 'total_assets')} AS a, {_over('retained_earnings', 'total_assets')} AS b,
        {_over('ebit', 'total_assets')} AS c, {_over('marketcap', 'current_liabilities')} AS d,
        {_over('total_revenue', 'total_assets')} AS e
    FROM inputs),
again AS (SELECT *, {Z} AS z FROM ratios),
ranked AS (
    SELECT *, CASE WHEN z <= 1.8 THEN 'In Distress' WHEN z <= 3.0 THEN 'Gray Zone' WHEN z > 3.0 THEN 'Safe Zone' END
        AS restated_rank FROM again)
SELECT symbol, balance_period, income_period, stored_z, stored_rank, z AS restated_z, restated_rank,
    stored_rank IS DISTINCT FROM restated_rank AS zone_changed
FROM ranked
"""

PIOTROSKI_F_SCORE_SQL = f"""
WITH shared AS (
    SELECT b.*, i.net_income, i.gross_profit, i.total_revenue
    FROM {_newest(BALANCE)} b JOIN {_newest(INCOME)} i ON i.symbol = b.symbol AND i.last_updated = b.last_updated),
latest AS (
    SELECT s.*, c.operating_cash_flow
    FROM shared s JOIN {_newest(CASHFLOW)} c ON c.symbol = s.symbol AND c.last_updated = s.last_updated
    QUALIFY row_number() OVER (PARTITION BY s.symbol ORDER BY s.last_updated DESC) = 1),
paired AS (
    SELECT n.symbol, n.last_updated AS period, o.last_updated AS year_ago,
        {_over('n.net_income', 'n.total_assets')} > 0 AS roa_positive,
        n.operating_cash_flow > 0 AS cash_positive,
        n.operating_cash_flow > n.net_income AS cash_above_income,
        {_over('n.net_income', 'n.total_assets')} > {_over('o.net_income', 'o.total_assets')} AS roa_up,
        {_over('n.long_term_debt', 'n.total_assets')} < {_over('o.long_term_debt', 'o.total_assets')} AS leverage_down,
        {_over('n.working_capital', 'n.current_liabilities')}
            > {_over('o.working_capital', 'o.current_liabilities')} AS liquidity_up,
        n.ordinary_shares_number <= o.ordinary_shares_number AS not_diluted,
        {_over('n.gross_profit', 'n.total_revenue')} > {_over('o.gross_profit', 'o.total_revenue')} AS margin_up,
        {_over('n.total_revenue', 'n.total_assets')} > {_over('o.total_revenue', 'o.total_assets')} AS turnover_up
    FROM latest n LEFT JOIN shared o ON o.symbol = n.symbol
        AND date_trunc('month', o.last_updated) = date_trunc('month', n.last_updated) - INTERVAL 1 YEAR
    QUALIFY row_number() OVER (PARTITION BY n.symbol ORDER BY o.last_updated DESC NULLS LAST) = 1)
SELECT *, CAST(CAST(roa_positive AS INT) + CAST(cash_positive AS INT) + CAST(cash_above_income AS INT)
    + CAST(roa_up AS INT) + CAST(leverage_down AS INT) + CAST(liquidity_up AS INT) + CAST(not_diluted AS INT)
    + CAST(margin_up AS INT) + CAST(turnover_up AS INT) AS INT) AS f_score
FROM paired
"""


def _known(name: str) -> str:
    contract, columns = PANEL[name]
    return f"""
{name} AS (
    SELECT g.run_id, g.symbol, c.last_updated AS {name}_period, {", ".join(f"c.{c}" for c in columns)}
    FROM grid g JOIN {_fetched(contract)} c ON c.symbol = g.symbol AND c.known_at <= g.as_of
    QUALIFY row_number() OVER (PARTITION BY g.run_id, g.symbol
        ORDER BY c.last_updated DESC, c.fetched_at DESC, c.fetch_id DESC) = 1)"""


POINT_IN_TIME_PANEL_SQL = f"""
WITH grid AS (
    SELECT r.run_id, r.started_at AS as_of, u.symbol
    FROM ({UNIVERSE}) u, load_runs r WHERE r.dataset = 'equity_info'),
{_known('balance')},
{_known('income')},
{_known('cashflow')}
SELECT g.run_id, g.as_of, g.symbol, b.* EXCLUDE (run_id, symbol), i.* EXCLUDE (run_id, symbol), c.* EXCLUDE (run_id, symbol)
FROM grid g LEFT JOIN balance b ON b.run_id = g.run_id AND b.symbol = g.symbol
LEFT JOIN income i ON i.run_id = g.run_id AND i.symbol = g.symbol
LEFT JOIN cashflow c ON c.run_id = g.run_id AND c.symbol = g.symbol
"""
