"""Price-series models: returns, ranges, volatility, calendars, ETF returns.

Offsets and frames count rows, not calendar days, and partial frames yield
values.  Every window is partitioned by symbol and ordered by date, so Spark
evaluates all of them after a single exchange; a symbol holds at most one row
per trading day, so no partition grows with anything but the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import log_ratio, relative_change
from quoteflow.operators.dedupe import top_n_per_key

# Rows in the rolling frames.
YEAR_ROWS = 252
VOL_SHORT_ROWS = 20
VOL_LONG_ROWS = 60
HORIZONS = (5, 20, 60)


def by_symbol(key: str = "symbol", time: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(time)


def price_metrics(staged_prices: DataFrame, price: str = "close") -> DataFrame:
    """Return, range and volatility metrics for every priced symbol and date.

    The unadjusted close is used throughout (the price column is a parameter).
    """
    w = by_symbol()
    c = F.col(price)
    year = w.rowsBetween(-(YEAR_ROWS - 1), Window.currentRow)
    vol = w.rowsBetween(-(VOL_SHORT_ROWS - 1), Window.currentRow)
    base = staged_prices.select("symbol", "date", c.alias("close"))
    prev = F.lag("close", 1).over(w)
    with_prev = base.withColumn("prev_close", prev)
    metrics = with_prev.select(
        "symbol",
        "date",
        "close",
        "prev_close",
        relative_change("close", "prev_close").alias("daily_return"),
        log_ratio("close", "prev_close").alias("log_return"),
        *[
            relative_change(F.col("close"), F.lag("close", n).over(w)).alias(f"return_{n}d")
            for n in HORIZONS
        ],
        F.max("close").over(year).alias("high_52w"),
        F.min("close").over(year).alias("low_52w"),
    )
    return metrics.withColumn("volatility_20d", F.stddev_samp("daily_return").over(vol))


def etf_returns(staged_prices: DataFrame, sector_etfs: DataFrame) -> DataFrame:
    """Daily return of each mapped sector ETF on its own price rows.

    The sector map is a seed of one row per sector; it is broadcast for the
    semi join once its size is checked.
    """
    etfs = sector_etfs.select(F.col("etf_symbol").alias("symbol")).distinct()
    rows = staged_prices.join(etfs, "symbol", "left_semi")
    w = by_symbol()
    out = rows.select(
        F.col("symbol").alias("etf_symbol"),
        "date",
        relative_change(F.col("close"), F.lag("close", 1).over(w)).alias("etf_daily_return"),
    )
    return out


def trading_calendar(staged_prices: DataFrame) -> DataFrame:
    """Distinct price dates over all symbols, with the symbols priced and bounds.

    The bounds are scalar subqueries over the day aggregate: each is reduced
    to one value and attached to every day as a constant, so no single task
    sees the whole calendar and no join is needed.
    """
    days = staged_prices.groupBy("date").agg(F.count(F.lit(1)).alias("symbols_priced"))
    return days.select(
        "date",
        "symbols_priced",
        days.agg(F.min("date")).scalar().alias("first_date"),
        days.agg(F.max("date")).scalar().alias("last_date"),
    )


def compact_history(staged_prices: DataFrame, rows: int = 100) -> DataFrame:
    """The newest ``rows`` bars per symbol, as a compact refresh would fetch."""
    newest = top_n_per_key(staged_prices, ["symbol"], [F.col("date").desc()], rows)
    return newest.select("symbol", "date", "close")
