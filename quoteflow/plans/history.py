"""Point-in-time history: fundamentals versions and as-of enrichments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.operators import asof_join, latest_per_key
from quoteflow.plans.staging import MACRO_INDICATORS
from quoteflow.session import exists

# Columns whose change opens a new fundamentals version.  Name, exchange,
# currency and country changes alone are ignored.
TRACKED = [
    "sector",
    "industry",
    "market_cap",
    "pe_ratio",
    "peg_ratio",
    "book_value",
    "eps",
    "dividend_per_share",
    "dividend_yield",
    "beta",
    "profit_margin",
    "week_52_high",
    "week_52_low",
]
HISTORY_COLUMNS = ["symbol", "company_name", *TRACKED, "valid_from", "valid_to"]

_TEXT = ["symbol", "company_name", "sector", "industry"]
#: Columns of a stored history; ``run`` is the folder of the run that wrote a row.
STORED_VERSIONS = T.StructType(
    [T.StructField(c, T.StringType() if c in _TEXT else T.DoubleType()) for c in HISTORY_COLUMNS[:-2]]
    + [
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("changed_columns", T.ArrayType(T.StringType())),
        T.StructField("is_open", T.BooleanType()),
        T.StructField("run", T.StringType()),
    ]
)

# The open end of a validity interval when closed for range lookups.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)


def snapshot_runs(staged_overview: DataFrame) -> DataFrame:
    """One snapshot run per symbol and load time: the load with the greatest key."""
    order = ["source_s3_key"] + [c for c in staged_overview.columns if c not in
                                 ("symbol", "loaded_at", "source_s3_key")]
    return latest_per_key(staged_overview, ["symbol", "loaded_at"], order)


def fundamentals_snapshot(staged_overview: DataFrame) -> DataFrame:
    """Slowly changing fundamentals history built from all loads at once.

    A run opens a version when any tracked column differs from the open
    version, comparing NULLs as equal.  The open version always carries the
    tracked values of the previous run (an unchanged run leaves them equal),
    so comparing each run with the previous one by ``lag`` gives the same
    versions as applying runs one by one.  ``valid_to`` is the next version's
    ``valid_from``; the newest stays open (NULL).
    """
    runs = snapshot_runs(staged_overview)
    w = Window.partitionBy("symbol").orderBy("loaded_at")
    tracked = F.struct(*TRACKED)
    prev = F.lag(tracked).over(w)
    flagged = runs.withColumn(
        "_opens", F.row_number().over(w) == 1
    ).withColumn("_changed", ~tracked.eqNullSafe(prev))
    versions = flagged.where(F.col("_opens") | F.col("_changed"))
    vw = Window.partitionBy("symbol").orderBy("loaded_at")
    return versions.select(
        "symbol",
        "company_name",
        *TRACKED,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(vw).alias("valid_to"),
    )


def daily_runs(staged_overview: DataFrame) -> DataFrame:
    """What one snapshot run a day sees anew: each symbol's latest load of each UTC date."""
    dated = staged_overview.withColumn("_run_date", F.to_date("loaded_at"))
    return latest_per_key(dated, ["symbol", "_run_date"], ["loaded_at", "source_s3_key"]).drop("_run_date")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], STORED_VERSIONS)
    return spark.read.schema(STORED_VERSIONS).parquet(path)


def apply_snapshot(spark: SparkSession, path: str, run: str, loads: DataFrame) -> None:
    """Apply snapshot runs to the history stored at ``path``.

    ``loads`` holds the overview loads that earlier runs have not seen, one per
    symbol and load time.  A load without an open version opens one; a load
    whose tracked values differ from the open version (NULL equal to NULL)
    closes it and opens the next at the same time.  Loads no newer than the
    open version are ignored.

    ``run`` names the run and sorts after all earlier ones.  A run writes the
    versions that it closed and all that are open after it, so closed versions
    are never rewritten, and a repeated run replaces its own files alone.
    """
    stored = _stored(spark, path).where(F.col("run") < run)
    opened = stored.where(F.col("is_open") & (F.col("run") == stored.agg(F.max("run")).scalar())).drop("run", "is_open")
    loaded = loads.select("symbol", "company_name", *TRACKED, F.col("loaded_at").alias("valid_from"))
    symbol = Window.partitionBy("symbol")
    w = symbol.orderBy("valid_from", F.col("version").asc_nulls_last())
    known = F.col("version").isNotNull()
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in sorted(TRACKED)]))
    versions = (
        opened.unionByName(loaded, allowMissingColumns=True)
        .withColumn("_since", F.max(F.when(known, F.col("valid_from"))).over(symbol))
        .where(known | F.col("_since").isNull() | (F.col("valid_from") > F.col("_since")))
        .withColumn("_before", F.lag(F.struct(*TRACKED)).over(w))
        .withColumn("changed_columns", F.when(known, F.col("changed_columns")).when(F.col("_before").isNotNull(), differing))
        .where(known | F.col("_before").isNull() | (F.size("changed_columns") > 0))
        .withColumn("valid_to", F.lead("valid_from").over(w))
        .withColumn("version", (F.coalesce(F.max("version").over(symbol), F.lit(0)) + F.count(F.when(~known, 1)).over(w)).cast("int"))
        .withColumn("is_open", F.col("valid_to").isNull())
    )
    versions.select([f.name for f in STORED_VERSIONS if f.name != "run"]).write.mode("overwrite").parquet(f"{path}/run={run}")


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions of a stored history, with ``version`` and the ``changed_columns`` that opened it."""
    stored = _stored(spark, path)
    return stored.where(~F.col("is_open") | (F.col("run") == stored.agg(F.max("run")).scalar())).drop("run", "is_open")


def snapshot_log(versions: DataFrame) -> DataFrame:
    """What each daily snapshot run changed: one row per version that it opened."""
    return versions.select(
        F.to_date("valid_from").alias("run_date"),
        "symbol",
        F.when(F.col("version") == 1, "opened").otherwise("changed").alias("action"),
        "changed_columns",
        "version",
    )


def fundamentals_intervals(history: DataFrame) -> DataFrame:
    """History with the open end closed at 9999-12-31 00:00:00 UTC."""
    return history.select(
        *[c for c in HISTORY_COLUMNS if c != "valid_to"],
        F.coalesce("valid_to", F.lit(OPEN_END).cast("timestamp")).alias("valid_to"),
    )


def fundamentals_as_of(
    staged_prices: DataFrame,
    intervals: DataFrame,
    columns: Sequence[str] = ("valid_from", "market_cap", "pe_ratio", "dividend_yield", "beta"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Attach to every price row ``columns`` of the version valid on its date.

    The price rows keep their symbol, date and the columns named in ``keep``.

    Validity is cut to UTC dates: a version covers ``date(valid_from) <= d <
    date(valid_to)``.  Versions whose date range is empty can never match and
    are dropped, which leaves non-overlapping ranges, so the match is the
    newest version starting on or before the date (an as-of join), guarded by
    its end date.
    """
    ranges = intervals.select(
        "symbol",
        "valid_from",
        F.to_date("valid_from").alias("from_day"),
        F.to_date("valid_to").alias("to_day"),
        *[c for c in columns if c != "valid_from"],
    ).where(F.col("from_day") < F.col("to_day"))
    prices = staged_prices.select("symbol", "date", *keep)
    joined = asof_join(prices, ranges, ["symbol"], "date", "from_day", [*columns, "to_day"], ["valid_from"])
    live = F.col("date") < F.col("to_day")
    return joined.select(
        "symbol",
        "date",
        *keep,
        *[F.when(live, F.col(c)).alias(c) for c in columns],
    )


def earnings_as_of(staged_prices: DataFrame, reported: DataFrame) -> DataFrame:
    """Attach to every price row the latest report published on or before it.

    A report is visible on its own report date; ties on the report date go to
    the latest fiscal period.  No tolerance: an old report still matches.
    """
    prices = staged_prices.select("symbol", "date")
    events = reported.select(
        "symbol", "reported_date", "fiscal_date_ending", "reported_eps",
        "surprise", "surprise_percentage",
    )
    joined = asof_join(
        prices,
        events,
        ["symbol"],
        "date",
        "reported_date",
        ["reported_eps", "surprise", "surprise_percentage", "reported_date"],
        ["fiscal_date_ending"],
    )
    return joined.select(
        "symbol",
        "date",
        "reported_eps",
        F.col("surprise").alias("earnings_surprise"),
        F.col("surprise_percentage").alias("earnings_surprise_pct"),
        F.col("reported_date").alias("earnings_reported_date"),
    )


def macro_daily(staged_prices: DataFrame, staged_macro: DataFrame) -> DataFrame:
    """Macro series carried forward onto the trading calendar.

    Each calendar date takes, per indicator, the observation with the greatest
    period date on or before it, its value even if NULL.  The calendar is one
    row per trading day, so the as-of join runs per indicator over a set that
    grows only with the span of days.
    """
    calendar = staged_prices.select("date").distinct()
    names = F.array(*[F.lit(n) for n in MACRO_INDICATORS])
    left = calendar.select("date", F.explode(names).alias("indicator"))
    obs = staged_macro.select("indicator", "period_date", "value", F.lit(True).alias("found"))
    joined = asof_join(left, obs, ["indicator"], "date", "period_date", ["value", "found"])
    return joined.groupBy("date").agg(
        *[F.max(F.when(F.col("indicator") == n, F.col("value"))).alias(n) for n in MACRO_INDICATORS],
        F.max("found").alias("_found"),
    ).where(F.col("_found")).drop("_found")
