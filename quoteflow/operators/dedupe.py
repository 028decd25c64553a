"""Last-delivery-wins deduplication and top-n per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, then by the other columns.

    An aggregate of ``max(struct(...))``: its partial step, hashed or sorted,
    collapses repeated deliveries before the shuffle, so a hot key sends at
    most one row per map task, and the result is deterministic (unlike
    ``dropDuplicates``, which keeps an arbitrary row).
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    winner = F.max(F.struct(*ordered)).alias("_winner")
    agg = df.groupBy(*keys).agg(winner)
    cols = {c: F.col(c) for c in keys}
    cols.update({c: F.col("_winner")[c].alias(c) for c in rest})
    return agg.select(*[cols[c] for c in df.columns])


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """The first ``n`` rows per key by ``order``.

    ``row_number() <= n`` is planned as a window group limit, which Spark also
    applies per map task before the shuffle, so a hot key ships at most ``n``
    rows from each task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= n).drop("_rank")


def latest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The single first row per key by ``order`` (for example newest date first)."""
    return top_n_per_key(df, keys, order, 1)
