"""As-of join: attach to each left row the latest right row at or before its time.

Spark has no as-of join, and an inequality join plans as a nested loop.  This
is a sort-based merge instead: both sides are unioned, ordered by time within
the ``by`` key (right rows first on equal times, so a right row is visible at
its own time), and the last right row is carried forward as one struct.
Carrying a struct rather than column-by-column ``last(ignorenulls)`` keeps a
matched row's NULL values NULL instead of reviving older ones.  One shuffle on
``by``; work is O(n log n) per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    right_tiebreak: Sequence[str] = (),
    inclusive: bool = True,
    prefix: str = "",
) -> DataFrame:
    """Left join each ``left`` row to the newest ``right`` row of its key.

    A right row matches when its ``right_time`` is at or before (``inclusive``)
    or strictly before the left row's ``left_time``.  Among right rows with the
    same time, the one that is greatest by ``right_tiebreak`` wins.  The result
    holds every left column plus ``right_cols`` (renamed with ``prefix``), NULL
    when nothing matches.  There is no tolerance: an old match still matches.
    """
    by = list(by)
    left_cols = left.columns
    carried = list(dict.fromkeys(list(right_cols) + list(right_tiebreak)))
    right_side = 0 if inclusive else 2
    l_rows = left.select(
        *[F.col(k) for k in by],
        F.col(left_time).cast("timestamp").alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
        F.lit(None).alias("_r"),
    )
    r_struct = F.struct(*[F.col(c) for c in carried])
    r_rows = right.select(
        *[F.col(k) for k in by],
        F.col(right_time).cast("timestamp").alias("_t"),
        F.lit(right_side).alias("_side"),
        F.lit(None).alias("_l"),
        r_struct.alias("_r"),
    )
    l_rows = l_rows.withColumn("_r", F.lit(None).cast(r_rows.schema["_r"].dataType))
    r_rows = r_rows.withColumn("_l", F.lit(None).cast(l_rows.schema["_l"].dataType))
    both = l_rows.unionByName(r_rows)
    ties: list[Column] = [F.col("_r")[c].asc_nulls_first() for c in right_tiebreak]
    w = (
        Window.partitionBy(*by)
        .orderBy(F.col("_t").asc_nulls_first(), F.col("_side"), *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = both.withColumn("_m", F.last("_r", ignorenulls=True).over(w))
    out = matched.where(F.col("_side") == 1)
    return out.select(
        *[F.col(c) if c in by else F.col("_l")[c].alias(c) for c in left_cols],  # a filter on the key then reaches both sides
        *[F.col("_m")[c].alias(prefix + c) for c in right_cols],
    )
