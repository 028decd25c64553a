"""Published column contracts of the dimensions, the fact and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """A schema from ``name type, name type, ...`` text."""
    fields = []
    for part in spec.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype]))
    return T.StructType(fields)


FACT = _schema(
    "symbol string, date date, close double, prev_close double, daily_return double,"
    " log_return double, return_5d double, return_20d double, return_60d double,"
    " volatility_20d double, high_52w double, low_52w double, rsi double, macd double,"
    " macd_signal double, macd_hist double, adx double, bb_upper double, bb_middle double,"
    " bb_lower double, avg_ticker_sentiment double, avg_overall_sentiment double,"
    " article_count int, real_gdp double, inflation double, unemployment double,"
    " sector string, sector_return double, market_cap double, pe_ratio double,"
    " dividend_yield double, beta double, reported_eps double, earnings_surprise double,"
    " earnings_surprise_pct double, earnings_reported_date date"
)
DIM_DATE = _schema(
    "date_day date, day_of_week int, day_name string, is_trading_day boolean,"
    " has_prices boolean, week_of_year int, month_number int, month_name string,"
    " quarter int, year_number int, is_month_end boolean"
)
DIM_SECURITY = _schema(
    "symbol string, company_name string, sector string, industry string, is_active boolean"
)
RISK_MONITOR = _schema(
    "symbol string, company_name string, sector string, date date, close double,"
    " volatility_20d double, volatility_60d double, beta double,"
    " distance_from_52w_high double, current_drawdown double, max_drawdown_to_date double"
)
WATCHLIST_DAILY = _schema(
    "symbol string, company_name string, sector string, date date, close double,"
    " daily_return double, wtd_return double, mtd_return double, ytd_return double,"
    " rsi double, avg_ticker_sentiment double, article_count int"
)

CONTRACTS: dict[str, T.StructType] = {
    "daily_fact": FACT,
    "dim_date": DIM_DATE,
    "dim_security": DIM_SECURITY,
    "risk_monitor": RISK_MONITOR,
    "watchlist_daily": WATCHLIST_DAILY,
}


def conform(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Cast and order columns to a contract (missing columns raise)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.fields])


def contract_differences(schema: T.StructType, contract: T.StructType) -> list[tuple[str, str, str, str]]:
    """Missing, extra, retyped or reordered columns as (column, issue, expected, actual).

    NOT NULL is not compared: Parquet reads every column back as nullable, so
    nullability is a data check.
    """
    actual = {f.name: f.dataType for f in schema.fields}
    expected = {f.name: f.dataType for f in contract.fields}
    out = []
    for name, dtype in expected.items():
        if name not in actual:
            out.append((name, "missing", dtype.simpleString(), None))
        elif actual[name] != dtype:
            out.append((name, "type", dtype.simpleString(), actual[name].simpleString()))
    for name, dtype in actual.items():
        if name not in expected:
            out.append((name, "extra", None, dtype.simpleString()))
    if not out and [f.name for f in schema.fields] != [f.name for f in contract.fields]:
        out.append(("*", "order", ",".join(expected), ",".join(actual)))
    return out


class ContractError(ValueError):
    """A model's columns do not match its published contract."""


def require_contract(df: DataFrame, contract: T.StructType, model: str) -> DataFrame:
    """Raise before writing when ``df`` breaks its contract; return it unchanged."""
    diffs = contract_differences(df.schema, contract)
    if diffs:
        raise ContractError(f"{model} breaks its contract: {diffs}")
    return df
