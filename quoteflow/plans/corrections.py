"""Bringing late deliveries into a stored fact, restating only what they change.

An incremental load never looks back before the fact's greatest date.  Late
prices, revised reports and repeated news do reach older rows, so this step
first works out which rows they can reach:

- a close reaches every row that has it among its last 252;
- fundamentals and earnings reports reach the days on which they are the valid
  ones, before or after the delivery;
- indicators, sentiment, sector returns and macro values reach their own days.

Only those rows are computed anew, and only months in which one of them really
differs are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.catalog import MarketData
from quoteflow.plans import history, marts, prices
from quoteflow.plans.contracts import FACT
from quoteflow.plans.publish import read_fact, replace_rows
from quoteflow.plans.warehouse import fact_differences

KEYS = ["symbol", "date"]
FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two versions of a model holds, nulls being equal."""
    sides = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    return sides.groupBy(*after.columns).agg(F.sum("_side").alias("_side")).where("_side != 0").drop("_side")


def _report_days(reported: DataFrame) -> DataFrame:
    """The days on which each earnings report is a symbol's latest one."""
    values = F.struct("fiscal_date_ending", "reported_eps", "surprise", "surprise_percentage")
    latest = reported.groupBy("symbol", F.col("reported_date").alias("start")).agg(F.max(values).alias("report"))
    until = F.lead("start").over(Window.partitionBy("symbol").orderBy("start"))
    return latest.select("symbol", "start", until.alias("stop"), "report")


def _version_days(intervals: DataFrame) -> DataFrame:
    """The days on which each version of the fundamentals is valid."""
    values = F.struct("market_cap", "pe_ratio", "dividend_yield", "beta")
    return intervals.select("symbol", F.to_date("valid_from").alias("start"), F.to_date("valid_to").alias("stop"), values.alias("version"))


def _sector_days(before: MarketData, after: MarketData) -> DataFrame:
    """Days on which a symbol's sector, or the return of its sector's fund, changed."""
    sectors = after.latest_overview.select("symbol", "sector")
    moved = changed_rows(before.latest_overview.select("symbol", "sector"), sectors)
    funds = changed_rows(before.etf_returns, after.etf_returns).select("etf_symbol", "date").distinct()
    members = sectors.join(after.sector_etfs.select("sector", "etf_symbol"), "sector")
    return moved.select("symbol", F.lit(FIRST_DAY).cast("date").alias("start"), F.lit(LAST_DAY).cast("date").alias("stop")).unionByName(
        funds.join(members, "etf_symbol").select("symbol", F.col("date").alias("start"), F.date_add("date", 1).alias("stop"))
    )


def reached_rows(before: MarketData, after: MarketData) -> DataFrame:
    """Symbol and date of the fact rows that can differ between two states of the inputs.

    Periods (``start`` to before ``stop``) are laid over a symbol's price rows in
    one ordered pass: each start adds one, each stop takes it away again.
    """
    single = [
        changed_rows(getattr(before, model), getattr(after, model)).select("symbol", F.col("date").alias("start"), F.date_add("date", 1).alias("stop"))
        for model in ("pivot_technicals", "daily_sentiment")
    ]
    valid = [
        changed_rows(_report_days(before.reported_earnings), _report_days(after.reported_earnings)),
        changed_rows(_version_days(before.fundamentals_intervals), _version_days(after.fundamentals_intervals)),
    ]
    periods = reduce(DataFrame.unionByName, [p.select("symbol", "start", "stop") for p in (*single, *valid, _sector_days(before, after))])
    ends = F.explode(F.array(
        F.struct(F.col("start").alias("date"), F.lit(1).alias("step")),
        F.struct(F.coalesce("stop", F.lit(LAST_DAY).cast("date")).alias("date"), F.lit(-1).alias("step")),
    ))
    marks = periods.select("symbol", ends.alias("end")).select("symbol", "end.*", F.lit(False).alias("priced"), F.lit(False).alias("moved"))

    active = marts.active_symbols(after.watchlist)
    known = before.stage_prices.select(*KEYS, F.struct("close").alias("_known"))
    closes = after.stage_prices.select(*KEYS, "close").join(active, "symbol", "left_semi").join(known, KEYS, "left")
    recent = Window.partitionBy("symbol").orderBy("date").rowsBetween(-(prices.YEAR_ROWS - 1), Window.currentRow)
    differs = ~F.struct("close").eqNullSafe(F.col("_known"))
    rows = closes.select(*KEYS, F.lit(0).alias("step"), F.lit(True).alias("priced"), F.max(differs).over(recent).alias("moved"))

    macro = changed_rows(before.macro_daily, after.macro_daily).select("date", F.lit(True).alias("_macro")).distinct()
    inside = F.sum("step").over(Window.partitionBy("symbol").orderBy("date")) > 0  # a day's marks count for all its rows
    laid = rows.unionByName(marks).withColumn("inside", inside).where("priced").join(macro, "date", "left")
    return laid.where(F.col("moved") | F.col("inside") | F.col("_macro").isNotNull()).select(*KEYS)


def restated_rows(data: MarketData, rows: DataFrame) -> DataFrame:
    """The fact's rows for the given symbols and dates."""
    series = data.stage_prices.join(rows.select("symbol").distinct(), "symbol", "left_semi")
    return marts.daily_fact(
        prices.price_metrics(series).join(rows, KEYS, "left_semi"),
        data.watchlist,
        data.pivot_technicals,
        data.daily_sentiment,
        data.sector_performance,
        history.fundamentals_as_of(rows, data.fundamentals_intervals),
        history.earnings_as_of(rows, data.reported_earnings),
        data.macro_daily,
    )


def correct_fact(spark: SparkSession, before: MarketData, after: MarketData, path: str, work: str) -> DataFrame:
    """Bring the fact at ``path`` from the inputs ``before`` to those ``after`` a delivery.

    Returns what was restated, by symbol and month.  ``work`` is a folder for
    what is written in between.  Doing it again finds nothing to restate.
    """

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    reached = written(reached_rows(before, after), "reached")
    fresh = written(restated_rows(after, reached), "restated")
    stored = read_fact(spark, path).join(reached, KEYS, "left_semi")
    found = written(fact_differences(stored, fresh), "differences")
    replace_rows(spark, path, fresh.join(found, KEYS, "left_semi").select(FACT.fieldNames()), f"{work}/months")
    return found.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.count_if(F.col("kind") == "missing").alias("rows_added"),
        F.count_if(F.col("kind") == "changed").alias("rows_changed"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
