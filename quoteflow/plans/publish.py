"""Writing the fact and dimensions: contracts, month partitions, increments.

The fact is written partitioned by month and sorted by symbol and date, so a
date filter prunes partitions and a symbol filter skips row groups by their
statistics.  An incremental load rewrites only the months it touches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.plans.contracts import FACT, conform, require_contract
from quoteflow.sources.tables import overwrite_partitions, with_month, write_table
from quoteflow.session import exists

MONTH = "month"
CHECKS = "check_name string, failures long, status string"
#: An empty table has no file to take the columns from.
STORED = T.StructType([*FACT.fields, T.StructField(MONTH, T.StringType())])


def write_fact(fact: DataFrame, path: str) -> None:
    """Check the 36-column contract, then rebuild the fact table by month."""
    require_contract(fact, FACT, "daily_fact")
    write_table(with_month(fact), path, [MONTH], ["symbol", "date"])


def write_checked_fact(spark: SparkSession, fact: DataFrame, path: str, rules: Mapping[str, Column]) -> None:
    """Write the fact with a report of its checks beside it, at ``{path}_checks``.

    ``rules`` are the conditions that a bad row meets.  They are counted while
    the rows are written, so the checks take no pass of their own.
    """
    checks = Observation("fact checks")
    write_fact(fact.observe(checks, *[F.count_if(bad).alias(name) for name, bad in rules.items()]), path)
    counts = {} if read_fact(spark, path).isEmpty() else checks.get  # nothing may be counted where no row is written
    report = [(name, counts.get(name, 0), "fail" if counts.get(name) else "pass") for name in rules]
    write_table(spark.createDataFrame(report, CHECKS).coalesce(1), f"{path}_checks")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the published fact back in contract order (without the month column)."""
    return conform(spark.read.schema(STORED).parquet(path), FACT)


def high_water_mark(target: DataFrame):
    """The target's greatest date over all symbols, as a scalar subquery."""
    return target.agg(F.max("date")).scalar()


def incremental_rows(target: DataFrame, source_fact: DataFrame) -> DataFrame:
    """The merged fact: target rows before the mark, source rows from it on.

    The mark is table-wide and inclusive; corrections dated before it are not
    applied.  An empty target has no mark, which counts as a first run.
    """
    mark = high_water_mark(target)
    kept = target.where(F.col("date") < mark)
    fresh = source_fact.where(mark.isNull() | (F.col("date") >= mark))
    return conform(kept, FACT).unionByName(conform(fresh, FACT))


def merge_fact(spark: SparkSession, target_path: str, source_fact: DataFrame, staging_path: str) -> None:
    """Incrementally load ``source_fact`` into the month-partitioned target.

    Fails when the target's schema differs from the contract.  Only the months
    from the mark's month on are rewritten; they are first staged elsewhere,
    because a table cannot be overwritten while it is being read.  Rerunning
    with the same input rewrites the same rows.
    """
    require_contract(source_fact, FACT, "daily_fact")
    if not exists(spark, target_path):
        write_fact(source_fact, target_path)
        return
    target = read_fact(spark, target_path)
    if target.isEmpty():
        write_fact(source_fact, target_path)
        return
    require_contract(spark.read.parquet(target_path).drop(MONTH), FACT, "daily_fact target")
    mark_month = F.trunc(high_water_mark(target), "month")
    merged = incremental_rows(target, source_fact)
    touched = merged.where(F.trunc("date", "month") >= mark_month)
    write_table(with_month(touched), staging_path, [MONTH], ["symbol", "date"])
    staged = spark.read.schema(STORED).parquet(staging_path)
    overwrite_partitions(staged, target_path, [MONTH], ["symbol", "date"])


def replace_rows(spark: SparkSession, path: str, rows: DataFrame, staging_path: str) -> None:
    """Add ``rows`` to the stored fact in place of those with the same symbol and date.

    Only the months of these rows are written, after they were staged
    elsewhere.  The list of months is as short as the calendar.
    """
    months = [r[0] for r in with_month(rows).select(MONTH).distinct().collect()]
    if not months:
        return
    stored = spark.read.schema(STORED).parquet(path).where(F.col(MONTH).isin(months))
    kept = conform(stored.join(rows, ["symbol", "date"], "left_anti"), FACT)
    write_table(with_month(kept.unionByName(conform(rows, FACT))), staging_path, [MONTH], ["symbol", "date"])
    overwrite_partitions(spark.read.schema(STORED).parquet(staging_path), path, [MONTH], ["symbol", "date"])
