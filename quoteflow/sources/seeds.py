"""Seeds: lists kept by hand as CSV files, loaded as tables with declared types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.sources.raw import SCHEMAS, table_path

#: Key column of each seed.
SEED_KEYS = {"watchlist": "symbol", "sector_etfs": "sector"}
ISSUES = "seed string, column_name string, issue string, value string, rows long"


def read_seed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A seed's CSV file with its header line and declared types.

    Text comes back exactly as written: quoted values may hold commas, line
    breaks, backslashes, outer spaces and doubled quotes, and words such as
    ``None`` or ``true`` stay words.  An empty value is null, and so is one that
    does not fit a column's type.
    """
    schema = SCHEMAS[name]
    options = {
        "header": True, "enforceSchema": False, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    }
    rows = spark.read.schema(schema).options(**options).csv(path)
    texts = [f.name for f in schema if f.dataType.typeName() == "string"]
    return rows.withColumns({c: F.nullif(c, F.lit("")) for c in texts})


def seed_issues(seed: DataFrame, name: str) -> DataFrame:
    """Nulls in any column of a seed, and repeated keys, with the number of rows."""
    key = SEED_KEYS[name]
    nulls = seed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in seed.columns])
    empty = nulls.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in seed.columns])))
    empty = empty.where("rows > 0").select("column_name", F.lit("null").alias("issue"), F.lit(None).cast("string").alias("value"), "rows")
    again = seed.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("value")).agg(F.count("*").alias("rows")).where("rows > 1")
    again = again.select(F.lit(key).alias("column_name"), F.lit("repeated").alias("issue"), "value", "rows")
    return empty.union(again).select(F.lit(name).alias("seed"), "*")


def load_seeds(spark: SparkSession, files: Mapping[str, str], root: str) -> DataFrame:
    """Replace the seeds' tables under ``root`` by what their files hold; returns their issues.

    ``files`` has the CSV file of each seed.  Rows with issues are loaded as
    well; the issues are also written as the table ``seed_issues``.
    """
    found = spark.createDataFrame([], ISSUES)
    for name, file in files.items():
        read_seed(spark, file, name).write.mode("overwrite").parquet(table_path(root, name))
        found = found.union(seed_issues(spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name)), name))
    found.write.mode("overwrite").parquet(table_path(root, "seed_issues"))
    return spark.read.schema(ISSUES).parquet(table_path(root, "seed_issues"))
