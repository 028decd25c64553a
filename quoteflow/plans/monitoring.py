"""Watching the load: missing history, unusual volumes and requests to repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import utc_date
from quoteflow.plans.payloads import Ingested

#: Bars that a compact price request returns.
COMPACT_BARS = 100
#: Earlier weeks whose same weekday a day's volume is compared with.
WEEKS = 8
DAILY_QUOTA = 25


def history_gaps(staged_prices: DataFrame, compact_bars: int = COMPACT_BARS) -> DataFrame:
    """Runs of trading days that a symbol misses between its first and last price.

    Each price row takes its day's position in the calendar, so a gap is a jump
    in a symbol's positions.  The calendar is one sorted array, which grows only
    with the number of trading days.
    """
    calendar = staged_prices.agg(F.sort_array(F.collect_set("date")).alias("days"))
    days = calendar.scalar()
    placed = staged_prices.select("symbol", "date").join(calendar.select(F.posexplode("days").alias("at", "date")), "date")
    before = F.lag("at").over(Window.partitionBy("symbol").orderBy("at"))
    gaps = placed.withColumn("before", before).where("at - before > 1")
    return gaps.select(
        "symbol",
        F.get(days, F.col("before") + 1).alias("gap_start"),
        F.get(days, F.col("at") - 1).alias("gap_end"),
        (F.col("at") - F.col("before") - 1).cast("long").alias("missing_days"),
        F.when(F.col("before") + 1 >= F.size(days) - compact_bars, "compact").otherwise("full").alias("fetch"),
    )


def load_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows loaded per table and day, against the same weekday of the eight weeks before.

    ``tables`` maps each name to rows with ``loaded_at``.  Days without a load
    count as zero.  A day is an anomaly when it is over three standard
    deviations from the mean, and ``new`` with fewer than three days to compare.
    """
    loads = None
    for name, rows in tables.items():
        dated = rows.select(F.lit(name).alias("table_name"), utc_date("loaded_at").alias("load_date"))
        loads = dated if loads is None else loads.unionByName(dated)
    counts = loads.where("load_date is not null").groupBy("table_name", "load_date").agg(F.count("*").alias("row_count"))
    span = counts.groupBy("table_name").agg(F.sequence(F.min("load_date"), F.max("load_date")).alias("days"))
    every = span.select("table_name", F.explode("days").alias("load_date")).join(counts, ["table_name", "load_date"], "left").fillna(0, ["row_count"])
    earlier = Window.partitionBy("table_name", F.weekday("load_date")).orderBy("load_date").rowsBetween(-WEEKS, -1)
    compared = every.select(
        "*",
        F.avg("row_count").over(earlier).alias("expected"),
        F.stddev_samp("row_count").over(earlier).alias("spread"),
        F.count("row_count").over(earlier).alias("_seen"),
    )
    far = F.abs(F.col("row_count") - F.col("expected")) > 3 * F.col("spread") + 0.000001
    return compared.withColumn("status", F.when(F.col("_seen") < 3, "new").when(far, "anomaly").otherwise("normal")).drop("_seen")


def refetch_queue(landed: DataFrame, quota: int = DAILY_QUOTA) -> DataFrame:
    """Requests whose newest documents are unusable, dealt over days by the quota.

    The longest missing come first.  A request's position is the size of the
    (day, endpoint) groups before its own plus its rank within it, so no task
    sorts the whole queue.
    """
    run = Ingested(landed)
    request = ["endpoint", "symbol"]
    usable = run.decomposed.where(~F.col("quarantined")).groupBy(*request).agg(F.max("dt").alias("usable_dt"))
    failed = run.quarantine.join(usable, request, "left").where("usable_dt is null or dt > usable_dt")
    queue = failed.groupBy(*request).agg(
        F.min("dt").alias("missing_since"),
        F.count("*").alias("attempts"),
        F.max_by("severity", F.struct("dt", "source_key", "payload")).alias("severity"),
    )
    group = ["missing_since", "endpoint"]
    earlier = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)  # one row per day and endpoint
    sizes = queue.groupBy(*group).agg(F.count("*").alias("size"))
    starts = sizes.select(*group, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("symbol"))
    placed = queue.join(starts, group).withColumn("position", F.col("start") + rank)
    day = F.floor((F.col("position") - 1) / quota) + 1
    return placed.select(*request, "missing_since", "attempts", "severity", "position", day.cast("long").alias("run_day"))
