"""Raw keyed tables: declared schemas, keys, and readers.

A raw table holds the text key columns of one vendor endpoint, the item as a
JSON ``record`` string, its lineage key and the load time.  Keys are metadata
that the quality checks enforce; Parquet cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quoteflow.session import exists

_ENVELOPE = [
    T.StructField("record", T.StringType()),
    T.StructField("source_s3_key", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
]


def _raw(keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys] + _ENVELOPE)


# Key columns of every raw table, in order.
RAW_KEYS: dict[str, list[str]] = {
    "price_rows": ["symbol", "date"],
    "indicator_rows": ["endpoint", "symbol", "date"],
    "overview_loads": ["symbol"],
    "earnings_rows": ["symbol", "fiscal_date_ending", "report_type"],
    "news_rows": ["symbol", "url"],
    "macro_rows": ["indicator", "date"],
}

SCHEMAS: dict[str, T.StructType] = {name: _raw(keys) for name, keys in RAW_KEYS.items()}

SCHEMAS["payloads"] = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
SCHEMAS["watchlist"] = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)
SCHEMAS["sector_etfs"] = T.StructType(
    [T.StructField("sector", T.StringType()), T.StructField("etf_symbol", T.StringType())]
)
SCHEMAS["fiscal_year_ends"] = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("fiscal_year_end", T.StringType()),
        T.StructField("effective_from", T.DateType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; absent means empty.

    The schema is passed, never inferred, so text keys such as ``0012345``
    stay text.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)

