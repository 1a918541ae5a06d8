"""Fixed schemas of the four stored tables and the landing tables.

A *contract* is the ordered list of columns a stored table keeps. Payloads
bring whatever fields the provider sends; loading conforms them to the
contract, so the stored schema never drifts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema_of(ddl: str) -> StructType:
    """A flat schema from ``"name type, name type"`` text, built without a session."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


# Stored balance sheet measures, in stored order.
BALANCE_COLUMNS = (
    "ordinary_shares_number", "share_issued", "total_debt", "tangible_book_value",
    "invested_capital", "working_capital", "common_stock_equity", "total_capitalization",
    "stockholders_equity", "retained_earnings", "long_term_debt", "current_liabilities",
    "current_deferred_liabilities", "current_deferred_revenue", "current_debt",
    "total_assets", "inventory", "cash_and_cash_equivalents",
)

# Stored income statement measures, in stored order.
INCOME_COLUMNS = (
    "tax_rate_for_calcs", "normalized_ebitda", "total_unusual_items", "ebitda", "ebit",
    "total_expenses", "diluted_average_shares", "basic_average_shares", "diluted_eps",
    "basic_eps", "net_income", "pretax_income", "operating_income", "operating_expense",
    "research_and_development", "gross_profit", "cost_of_revenue", "total_revenue",
    "operating_revenue",
)

# Stored cash flow measures, in stored order.
CASHFLOW_COLUMNS = (
    "free_cash_flow", "repayment_of_debt", "issuance_of_debt", "capital_expenditure",
    "end_cash_position", "beginning_cash_position", "changes_in_cash", "financing_cash_flow",
    "long_term_debt_payments", "investing_cash_flow", "operating_cash_flow",
    "cash_flow_from_continuing_operating_activities", "stock_based_compensation",
    "depreciation",
)

# Stored profile fields after symbol and last_updated, in stored order, with their types.
EQUITY_FIELDS = (
    ("industry", "string"), ("sector", "string"), ("fulltimeemployees", "bigint"),
    ("beta", "double"), ("trailingpe", "double"), ("forwardpe", "double"),
    ("averagevolume", "bigint"), ("marketcap", "bigint"), ("fiftytwoweeklow", "double"),
    ("fiftytwoweekhigh", "double"), ("floatshares", "bigint"), ("sharesoutstanding", "bigint"),
    ("sharesshort", "bigint"), ("shortratio", "double"), ("bookvalue", "double"),
    ("shortname", "string"), ("currentprice", "double"), ("recommendationkey", "string"),
    ("numberofanalystopinions", "bigint"), ("totalcash", "bigint"), ("ebitda", "bigint"),
    ("totaldebt", "bigint"), ("totalrevenue", "bigint"), ("debttoequity", "double"),
    ("freecashflow", "bigint"), ("operatingcashflow", "bigint"), ("earningsgrowth", "double"),
    ("revenuegrowth", "double"), ("grossmargins", "double"), ("ebitdamargins", "double"),
    ("operatingmargins", "double"),
)


@dataclass(frozen=True)
class StatementContract:
    """A stored statement table and the landed statement kind that feeds it."""

    table: str
    statement: str
    columns: tuple[str, ...]

    @property
    def ddl(self) -> str:
        measures = ", ".join(f"{c} double" for c in self.columns)
        return f"symbol string, last_updated timestamp_ntz, {measures}"

    @property
    def schema(self) -> StructType:
        return schema_of(self.ddl)

    @property
    def stored_columns(self) -> list[str]:
        return ["symbol", "last_updated", *self.columns]


BALANCE = StatementContract("balance_sheet", "balance_sheet", BALANCE_COLUMNS)
INCOME = StatementContract("income_sheet", "income_stmt", INCOME_COLUMNS)
CASHFLOW = StatementContract("cashflow", "cashflow", CASHFLOW_COLUMNS)
STATEMENTS = (BALANCE, INCOME, CASHFLOW)

EQUITY_TABLE = "equity_info"
EQUITY_DDL = "symbol string, last_updated timestamp_ntz, " + ", ".join(
    f"{name} {kind}" for name, kind in EQUITY_FIELDS
)
EQUITY_SCHEMA = schema_of(EQUITY_DDL)
EQUITY_COLUMNS = [f.name for f in EQUITY_SCHEMA.fields]

STORED_SCHEMAS = {
    **{c.table: c.schema for c in STATEMENTS},
    EQUITY_TABLE: EQUITY_SCHEMA,
}

# Landing tables as the loaders receive them.
CONSTITUENTS_DDL = "symbol string, company string, sector string, industry string, headquarters string"
CELLS_DDL = (
    "fetch_id bigint, run_id bigint, symbol string, statement string, "
    "fetched_at timestamp_ntz, landed_at timestamp_ntz, pos int, period timestamp_ntz, "
    "item string, value double"
)
PROFILES_DDL = (
    "fetch_id bigint, run_id bigint, symbol string, fetched_at timestamp_ntz, "
    "landed_at timestamp_ntz, payload string"
)
LOAD_RUNS_DDL = (
    "run_id bigint, dataset string, started_at timestamp_ntz, ended_at timestamp_ntz, status string"
)

LANDING_SCHEMAS = {
    "constituents": schema_of(CONSTITUENTS_DDL),
    "statement_cells": schema_of(CELLS_DDL),
    "profile_payloads": schema_of(PROFILES_DDL),
    "load_runs": schema_of(LOAD_RUNS_DDL),
}

# Load outcomes, in the order the incremental loads test them.
WRITTEN, SKIPPED, MISSING = "written", "skipped", "missing"
