"""Studies over prices, reports and macro series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import json_map, parse_date, relative_change, sentinel_numeric, utc_date
from quoteflow.operators import asof_join, latest_per_key
from quoteflow.plans.history import fundamentals_as_of
from quoteflow.plans.prices import by_symbol
from quoteflow.plans.staging import DELIVERY_ORDER, MACRO_INDICATORS, latest_delivery

MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
DRIFT_ROWS = 20


def _active(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    return rows.join(watchlist.where("is_active").select("symbol"), "symbol", "left_semi")


def _month_number(name: Column) -> Column:
    """1 to 12 for an English month name in any case, NULL for any other text."""
    names = F.array(*[F.lit(m) for m in MONTHS])
    return F.nullif(F.array_position(names, F.lower(F.trim(name))), F.lit(0)).cast("int")


def fiscal_periods(staged_prices: DataFrame, watchlist: DataFrame, overview_loads: DataFrame, year_ends: DataFrame) -> DataFrame:
    """Fiscal year and quarter of each active security's price rows.

    The month in which the year ends comes from the dated list, else from the
    latest company overview.  A fiscal year is named after the calendar year in
    which it ends.
    """
    dated = year_ends.select("symbol", "effective_from", _month_number(F.col("fiscal_year_end")).alias("listed")).where("listed is not null")
    latest = latest_per_key(overview_loads, ["symbol"], DELIVERY_ORDER)
    given = latest.select("symbol", _month_number(json_map("record")["FiscalYearEnd"]).alias("given"))
    rows = _active(staged_prices.select("symbol", "date"), watchlist)
    rows = asof_join(rows, dated, ["symbol"], "date", "effective_from", ["listed"], ["listed"]).join(given, "symbol", "left")
    rows = rows.withColumn("end", F.coalesce("listed", "given"))
    into = F.pmod(F.month("date") - F.col("end") - 1, F.lit(12))  # whole months since the fiscal year began
    return rows.select(
        "symbol",
        "date",
        (F.year("date") + F.when(F.month("date") > F.col("end"), 1).when(F.col("end").isNotNull(), 0)).cast("int").alias("fiscal_year"),
        (F.floor(into / 3) + 1).cast("int").alias("fiscal_quarter"),
        F.last_day(F.add_months("date", (2 - into % 3).cast("int"))).alias("quarter_end"),
    )


def macro_lookahead(staged_prices: DataFrame, staged_macro: DataFrame, macro_rows: DataFrame) -> DataFrame:
    """The macro observation attached to each trading day beside the one known by then.

    A delivery counts from the later of its load date and its period's start.
    The greatest (period, delivery) so far is then a running maximum, looked up
    by an as-of join.
    """
    names = F.array(*[F.lit(n) for n in MACRO_INDICATORS])
    days = staged_prices.select("date").distinct().select("date", F.explode(names).alias("indicator"))
    used = staged_macro.select("indicator", F.col("period_date").alias("used_period"), F.col("value").alias("used_value"))
    days = asof_join(days, used, ["indicator"], "date", "used_period", ["used_period", "used_value"]).where("used_period is not null")
    delivered = macro_rows.withColumn("period", parse_date("date"))
    delivered = delivered.withColumn("since", F.greatest("period", utc_date("loaded_at")))
    so_far = F.max(F.struct("period", *DELIVERY_ORDER)).over(Window.partitionBy("indicator").orderBy("since"))
    known = delivered.select("indicator", "since", so_far.alias("best")).select(
        "indicator",
        "since",
        F.col("best.period").alias("known_period"),
        sentinel_numeric(json_map("best.record")["value"]).alias("known_value"),
    )
    both = asof_join(days, known, ["indicator"], "date", "since", ["known_period", "known_value"])
    same = F.col("used_period").eqNullSafe(F.col("known_period")) & F.col("used_value").eqNullSafe(F.col("known_value"))
    return both.select("date", "indicator", "used_period", "used_value", "known_period", "known_value", (~same).alias("lookahead"))


def earnings_reaction(staged_prices: DataFrame, earnings_rows: DataFrame) -> DataFrame:
    """Each quarterly report with the return on its first trading day and in the 20 after.

    A report after the close is traded on the next day.  The reaction row is
    the newest one whose previous row is older than the first day on which the
    report can be traded, which an as-of join on the previous row's date finds.
    """
    w = by_symbol()
    bars = staged_prices.select(
        "symbol",
        F.col("date").alias("reaction_date"),
        F.lag("date").over(w).alias("previous_date"),
        relative_change("close", F.lag("close").over(w)).alias("reaction"),
        relative_change(F.lead("close", DRIFT_ROWS).over(w), "close").alias("drift_20d"),
    ).where("previous_date is not null")
    m = F.col("m")
    latest = latest_delivery(earnings_rows, ["symbol", "fiscal_date_ending", "report_type"])
    reports = latest.where("report_type = 'quarterly'").select("symbol", "fiscal_date_ending", json_map("record").alias("m")).select(
        "symbol",
        parse_date("fiscal_date_ending").alias("fiscal_date_ending"),
        parse_date(F.nullif(m["reportedDate"], F.lit(""))).alias("reported_date"),
        F.signum(sentinel_numeric(m["surprise"])).alias("side"),
        F.when(m["reportTime"] == "post-market", 1).otherwise(0).alias("wait"),
    )
    reports = reports.where("reported_date is not null").withColumn("traded_from", F.date_add("reported_date", F.col("wait")))
    measures = ["reaction_date", "reaction", "drift_20d"]
    found = asof_join(reports, bars, ["symbol"], "traded_from", "previous_date", measures, inclusive=False)
    reached = F.col("reaction_date") >= F.col("traded_from")
    outcome = F.when(F.col("side") > 0, "beat").when(F.col("side") < 0, "miss").when(F.col("side") == 0, "in line")
    return found.select("symbol", "fiscal_date_ending", "reported_date", outcome.alias("outcome"), *[F.when(reached, F.col(c)).alias(c) for c in measures])


def sector_index(price_metrics: DataFrame, intervals: DataFrame, sector_etfs: DataFrame, etf_returns: DataFrame) -> DataFrame:
    """Each sector's daily return over its companies, weighted by market value, and its ETF's.

    A company counts in the sector that its fundamentals name on the day.
    """
    priced = price_metrics.select("symbol", "date", "daily_return").where("daily_return is not null")
    valued = fundamentals_as_of(priced, intervals, ["market_cap", "sector"], keep=["daily_return"]).where("market_cap > 0")
    weighted = F.try_divide(F.sum(F.col("market_cap") * F.col("daily_return")), F.sum("market_cap"))
    index = valued.join(sector_etfs, "sector").groupBy("date", "sector", "etf_symbol").agg(F.count("*").alias("members"), weighted.alias("index_return"))
    return index.join(etf_returns, ["etf_symbol", "date"], "left").select(
        "date", "sector", "members", "index_return",
        F.col("etf_daily_return").alias("etf_return"),
        (F.col("index_return") - F.col("etf_daily_return")).alias("excess_return"),
    )


def return_correlations(price_metrics: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Correlation of daily returns of every two active securities over their shared days.

    Pairs meet by date and are summed in each task before the shuffle.
    """
    returns = _active(price_metrics.select("symbol", "date", "daily_return"), watchlist).where("daily_return is not null")
    a, b = returns.toDF("symbol_a", "date", "a"), returns.toDF("symbol_b", "date", "b")
    spread = F.stddev_pop("a") * F.stddev_pop("b")
    pairs = a.join(b, "date").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
    return pairs.agg(F.count("*").alias("days"), F.try_divide(F.covar_pop("a", "b"), spread).alias("correlation")).where("days >= 2")


def drawdown_episodes(staged_prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every fall of an active security from a peak: depth, length and recovery.

    Rows at the highest close so far start a stretch, and the rows below it
    follow; the next such row is the recovery.  All steps share one exchange on
    the symbol.  Rows without a positive close are passed over.
    """
    bars = _active(staged_prices, watchlist).where("close > 0").select("symbol", "date", "close")
    running = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = bars.withColumn("below", F.col("close") < F.max("close").over(running))
    placed = placed.withColumn("stretch", F.count_if(~F.col("below")).over(running))
    low = F.min(F.when(F.col("below"), F.struct("close", "date")))
    stretches = placed.groupBy("symbol", "stretch").agg(
        F.min("date").alias("peak_date"),
        F.max("close").alias("peak_close"),
        low.alias("low"),
        F.count_if("below").alias("days"),
    )
    found = stretches.withColumn("recovery_date", F.lead("peak_date").over(by_symbol(time="stretch"))).where("days > 0")
    return found.select(
        "symbol",
        "peak_date",
        "peak_close",
        F.col("low.date").alias("trough_date"),
        relative_change("low.close", "peak_close").alias("depth"),
        "days",
        "recovery_date",
    )
