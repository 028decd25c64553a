"""Publishing models as Parquet tables or session views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows clustered by the partition columns for the write.

    A rebalance rather than a plain repartition: adaptive execution splits a
    partition value that holds a large share of the rows (a hot month in an
    incremental load) over several tasks and merges small ones, so no task
    writes an unbounded folder alone.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Fully rebuild a table at ``path`` (optionally partitioned and sorted)."""
    out = df
    if partition_by:
        out = _clustered(out, partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite)."""
    out = _clustered(df, partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def with_month(df: DataFrame, date_col: str = "date", name: str = "month") -> DataFrame:
    """Add the month partition column (first day of the month, as text)."""
    return df.withColumn(name, F.date_format(F.trunc(date_col, "month"), "yyyy-MM"))
