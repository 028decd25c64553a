"""Dimensions, the daily fact and the two marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import (
    date_name,
    is_month_end,
    iso_week,
    iso_weekday,
    period_start,
    relative_change,
)
from quoteflow.operators.dedupe import latest_row_per_key
from quoteflow.plans.contracts import DIM_DATE, DIM_SECURITY, FACT, conform
from quoteflow.plans.prices import VOL_LONG_ROWS, etf_returns

TECHNICALS = ["rsi", "macd", "macd_signal", "macd_hist", "adx", "bb_upper", "bb_middle", "bb_lower"]


def active_symbols(watchlist: DataFrame) -> DataFrame:
    """Symbols of the watchlist marked active (one row each)."""
    return watchlist.where(F.col("is_active")).select("symbol").distinct()


def dim_date(staged_prices: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last price date, inclusive.

    The spine is generated from the bounds with ``sequence`` and joined to
    the distinct price dates; both are one row per day of the span.
    """
    bounds = staged_prices.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_day")
    )
    priced = staged_prices.select(F.col("date").alias("date_day")).distinct()
    priced = priced.withColumn("_priced", F.lit(True))
    days = spine.join(priced, "date_day", "left")
    d = F.col("date_day")
    out = days.select(
        d,
        iso_weekday(d).alias("day_of_week"),
        date_name(d, "EEEE").alias("day_name"),
        (iso_weekday(d) <= 5).alias("is_trading_day"),
        F.coalesce("_priced", F.lit(False)).alias("has_prices"),
        iso_week(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        date_name(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year_number"),
        is_month_end(d).alias("is_month_end"),
    )
    return conform(out, DIM_DATE)


def dim_security(watchlist: DataFrame, history: DataFrame) -> DataFrame:
    """Every watchlist row with the sector and industry of its newest version."""
    newest = latest_row_per_key(history, ["symbol"], [F.col("valid_from").desc()])
    out = watchlist.join(newest.select("symbol", "sector", "industry"), "symbol", "left")
    return conform(out, DIM_SECURITY)


def sector_performance(
    staged_prices: DataFrame,
    latest_overviews: DataFrame,
    watchlist: DataFrame,
    sector_etfs: DataFrame,
) -> DataFrame:
    """Each active symbol-day's sector and its sector ETF's raw daily return.

    The sector is the latest overview's (not point in time) and the ETF
    lookup is an exact string match.
    """
    base = staged_prices.select("symbol", "date").join(
        active_symbols(watchlist), "symbol", "left_semi"
    )
    sectors = latest_overviews.select("symbol", "sector")
    etf_map = sector_etfs.select("sector", "etf_symbol")
    with_sector = base.join(sectors, "symbol", "left").join(etf_map, "sector", "left")
    etf = etf_returns(staged_prices, sector_etfs).withColumnRenamed("etf_daily_return", "sector_return")
    out = with_sector.join(etf, ["etf_symbol", "date"], "left")
    return out.select("symbol", "date", "sector", "etf_symbol", "sector_return")


def daily_fact(
    metrics: DataFrame,
    watchlist: DataFrame,
    technicals: DataFrame,
    sentiment: DataFrame,
    sectors: DataFrame,
    fundamentals: DataFrame,
    earnings: DataFrame,
    macro: DataFrame,
) -> DataFrame:
    """One row per active symbol and price date with every enrichment.

    Every enrichment is a left lookup on (symbol, date), so the row count
    equals the active symbols' price rows; macro is looked up on date alone
    and holds at most one row per trading day.
    """
    macro_side = macro.select("date", "real_gdp", "inflation", "unemployment")
    base = metrics.join(active_symbols(watchlist), "symbol", "left_semi")
    keys = ["symbol", "date"]
    joined = (
        base.join(technicals.select(*keys, *TECHNICALS), keys, "left")
        .join(
            sentiment.select(*keys, "avg_ticker_sentiment", "avg_overall_sentiment", "article_count"),
            keys,
            "left",
        )
        .join(sectors.select(*keys, "sector", "sector_return"), keys, "left")
        .join(
            fundamentals.select(*keys, "market_cap", "pe_ratio", "dividend_yield", "beta"),
            keys,
            "left",
        )
        .join(
            earnings.select(
                *keys, "reported_eps", "earnings_surprise", "earnings_surprise_pct",
                "earnings_reported_date",
            ),
            keys,
            "left",
        )
        .join(macro_side, "date", "left")
    )
    out = joined.withColumn("article_count", F.coalesce("article_count", F.lit(0)).cast("int"))
    return conform(out, FACT)


def risk_monitor(fact: DataFrame, securities: DataFrame) -> DataFrame:
    """Volatilities, beta, drawdowns and distance from the 52-week high.

    Windows run over the fact's own rows per symbol; the running peak and
    running worst drawdown use unbounded-preceding frames, which Spark
    evaluates incrementally.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vol = w.rowsBetween(-(VOL_LONG_ROWS - 1), Window.currentRow)
    base = fact.select(
        "symbol", "date", "close", "daily_return", "volatility_20d", "beta", "high_52w",
        "sector",
    )
    step = base.select(
        "*",
        F.stddev_samp("daily_return").over(vol).alias("volatility_60d"),
        relative_change(F.col("close"), F.max("close").over(running)).alias("current_drawdown"),
    )
    step = step.withColumn("max_drawdown_to_date", F.min("current_drawdown").over(running))
    names = securities.select("symbol", "company_name", F.col("sector").alias("_dim_sector"))
    out = step.drop("sector").join(names, "symbol", "left")
    return out.select(
        "symbol",
        "company_name",
        F.col("_dim_sector").alias("sector"),
        "date",
        "close",
        "volatility_20d",
        "volatility_60d",
        "beta",
        relative_change("close", "high_52w").alias("distance_from_52w_high"),
        "current_drawdown",
        "max_drawdown_to_date",
    )


def watchlist_daily(fact: DataFrame, securities: DataFrame) -> DataFrame:
    """Daily and week-, month- and year-to-date returns with RSI and sentiment.

    A period return is measured from the close of the symbol's first fact row
    in that period (weeks start Monday), so a period's first day is 0.  The
    first close is carried forward from the rows where the period changes, so
    all three periods share the one per-symbol window.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = fact.select(
        "symbol", "date", "sector", "close", "daily_return", "rsi", "avg_ticker_sentiment",
        "article_count",
    )
    units = {"wtd": "week", "mtd": "month", "ytd": "year"}
    cols = []
    for name, unit in units.items():
        start = period_start("date", unit)
        first_of_period = F.lag(start).over(w).isNull() | (F.lag(start).over(w) != start)
        cols.append(F.when(first_of_period, F.struct(F.col("close").alias("c"))).alias(f"_{name}"))
    marked = base.select("*", *cols)
    firsts = [
        F.last(f"_{name}", ignorenulls=True).over(running)["c"].alias(f"_{name}_first")
        for name in units
    ]
    carried = marked.select("*", *firsts)
    names = securities.select("symbol", "company_name")
    out = carried.join(names, "symbol", "left")
    return out.select(
        "symbol",
        "company_name",
        "sector",
        "date",
        "close",
        "daily_return",
        *[relative_change("close", f"_{name}_first").alias(f"{name}_return") for name in units],
        "rsi",
        "avg_ticker_sentiment",
        "article_count",
    )
