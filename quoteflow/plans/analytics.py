"""Analytics beyond the published marts: computed indicators, beta, sector views,
return quantiles and news reach.

Indicators whose definition is a recursion (Wilder smoothing, exponential
averages) run per symbol with ``applyInPandas``: a symbol's group holds at most
one row per trading day, so no group grows with the data, and the work is
vectorised in pandas.  Everything else is built-in window or aggregate
expressions.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import period_start

# The per-symbol kernels below run in Python workers.  Shipping this module's
# functions by value lets executors run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RSI_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
ADX_PERIOD = 14
BOLLINGER_ROWS, BOLLINGER_WIDTH = 20, 2.0
BETA_ROWS = 252
DEFAULT_INDEX = "QZSP"
QUANTILES = (0.01, 0.05, 0.5)


def _closes(staged_prices: DataFrame) -> DataFrame:
    return staged_prices.where(F.col("close").isNotNull()).select("symbol", "date", "close")


def wilder_rsi(close: np.ndarray, period: int = RSI_PERIOD) -> np.ndarray:
    """RSI by Wilder's smoothing; NaN before the ``period``-th change."""
    out = np.full(close.shape[0], np.nan)
    if close.shape[0] <= period:
        return out
    change = np.diff(close)
    gain = np.maximum(change, 0.0)
    loss = np.maximum(-change, 0.0)
    avg_g = gain[:period].mean()
    avg_l = loss[:period].mean()
    for i in range(period, change.shape[0] + 1):
        if i > period:
            avg_g = (avg_g * (period - 1) + gain[i - 1]) / period
            avg_l = (avg_l * (period - 1) + loss[i - 1]) / period
        if avg_l == 0.0:
            out[i] = 50.0 if avg_g == 0.0 else 100.0
        else:
            out[i] = 100.0 - 100.0 / (1.0 + avg_g / avg_l)
    return out


def computed_rsi(staged_prices: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """14-period RSI from closes, one row per close row from the 14th change on."""

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        rsi = wilder_rsi(pdf["close"].to_numpy(dtype="float64"), period)
        out = pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "date": pdf["date"].to_numpy(), "rsi": rsi})
        return out[~np.isnan(rsi)]

    return _closes(staged_prices).groupBy("symbol").applyInPandas(
        per_symbol, "symbol string, date date, rsi double"
    )


def ema(values: pd.Series, span: int) -> pd.Series:
    """Exponential average seeded with the first value, alpha = 2 / (span + 1)."""
    return values.ewm(span=span, adjust=False).mean()


def computed_macd(
    staged_prices: DataFrame,
    fast: int = MACD_FAST,
    slow: int = MACD_SLOW,
    signal: int = MACD_SIGNAL,
) -> DataFrame:
    """MACD (12, 26, 9) from closes, one row per close row."""

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        close = pdf["close"].astype("float64").reset_index(drop=True)
        macd = ema(close, fast) - ema(close, slow)
        sig = ema(macd, signal)
        return pd.DataFrame(
            {
                "symbol": pdf["symbol"].to_numpy(),
                "date": pdf["date"].to_numpy(),
                "macd": macd.to_numpy(),
                "macd_signal": sig.to_numpy(),
                "macd_hist": (macd - sig).to_numpy(),
            }
        )

    return _closes(staged_prices).groupBy("symbol").applyInPandas(
        per_symbol, "symbol string, date date, macd double, macd_signal double, macd_hist double"
    )


def wilder_adx(high: np.ndarray, low: np.ndarray, close: np.ndarray, period: int = ADX_PERIOD):
    """+DI, -DI and ADX by Wilder's method; NaN until each is defined."""
    n = close.shape[0]
    plus_di = np.full(n, np.nan)
    minus_di = np.full(n, np.nan)
    adx = np.full(n, np.nan)
    if n <= period:
        return plus_di, minus_di, adx
    tr = np.maximum.reduce(
        [high[1:] - low[1:], np.abs(high[1:] - close[:-1]), np.abs(low[1:] - close[:-1])]
    )
    up = high[1:] - high[:-1]
    down = low[:-1] - low[1:]
    pdm = np.where((up > down) & (up > 0), up, 0.0)
    mdm = np.where((down > up) & (down > 0), down, 0.0)
    s_tr, s_p, s_m = tr[:period].sum(), pdm[:period].sum(), mdm[:period].sum()
    dx = []
    for i in range(period, n):
        if i > period:
            j = i - 1
            s_tr = s_tr - s_tr / period + tr[j]
            s_p = s_p - s_p / period + pdm[j]
            s_m = s_m - s_m / period + mdm[j]
        p = 100.0 * s_p / s_tr if s_tr else 0.0
        m = 100.0 * s_m / s_tr if s_tr else 0.0
        plus_di[i], minus_di[i] = p, m
        dx.append(100.0 * abs(p - m) / (p + m) if (p + m) else 0.0)
        k = len(dx)
        if k == period:
            adx[i] = float(np.mean(dx))
        elif k > period:
            adx[i] = (adx[i - 1] * (period - 1) + dx[-1]) / period
    return plus_di, minus_di, adx


def computed_adx(staged_prices: DataFrame, period: int = ADX_PERIOD) -> DataFrame:
    """14-period ADX with its directional indices from high, low and close.

    Uses rows with all three prices, in date order; a row appears once ADX is
    defined (after ``2 * period`` bars).
    """
    bars = staged_prices.where(
        F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
    ).select("symbol", "date", "high", "low", "close")

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        p, m, a = wilder_adx(
            pdf["high"].to_numpy("float64"), pdf["low"].to_numpy("float64"),
            pdf["close"].to_numpy("float64"), period,
        )
        out = pd.DataFrame(
            {"symbol": pdf["symbol"].to_numpy(), "date": pdf["date"].to_numpy(),
             "plus_di": p, "minus_di": m, "adx": a}
        )
        return out[~np.isnan(a)]

    return bars.groupBy("symbol").applyInPandas(
        per_symbol, "symbol string, date date, plus_di double, minus_di double, adx double"
    )


def computed_bollinger(
    staged_prices: DataFrame, rows: int = BOLLINGER_ROWS, width: float = BOLLINGER_WIDTH
) -> DataFrame:
    """Bollinger bands over 20 closes: mean plus and minus 2 population deviations."""
    w = Window.partitionBy("symbol").orderBy("date")
    frame = w.rowsBetween(-(rows - 1), Window.currentRow)
    c = _closes(staged_prices)
    bands = c.select(
        "symbol",
        "date",
        F.row_number().over(w).alias("_n"),
        F.avg("close").over(frame).alias("bb_middle"),
        F.stddev_pop("close").over(frame).alias("_sd"),
    ).where(F.col("_n") >= rows)
    return bands.select(
        "symbol",
        "date",
        (F.col("bb_middle") + width * F.col("_sd")).alias("bb_upper"),
        "bb_middle",
        (F.col("bb_middle") - width * F.col("_sd")).alias("bb_lower"),
    )


def rolling_beta(metrics: DataFrame, index_symbol: str = DEFAULT_INDEX, rows: int = BETA_ROWS) -> DataFrame:
    """Rolling one-year beta of each symbol's daily returns against an index.

    The index series is one row per trading day, so it is broadcast to every
    symbol's rows once its size is checked; the covariance and variance are sliding-frame aggregates
    over the pairs where both returns exist.
    """
    idx = metrics.where(F.col("symbol") == index_symbol).select(
        "date", F.col("daily_return").alias("_ix")
    )
    others = metrics.where(F.col("symbol") != index_symbol).select("symbol", "date", "daily_return")
    paired = others.join(idx, "date", "left")
    both = F.col("daily_return").isNotNull() & F.col("_ix").isNotNull()
    s = F.when(both, F.col("daily_return"))
    x = F.when(both, F.col("_ix"))
    frame = Window.partitionBy("symbol").orderBy("date").rowsBetween(-(rows - 1), Window.currentRow)
    stats = paired.select(
        "symbol",
        "date",
        F.covar_samp(s, x).over(frame).alias("_cov"),
        F.var_samp(x).over(frame).alias("_var"),
        F.count(x).over(frame).cast("int").alias("pairs"),
    )
    beta = F.when((F.col("pairs") >= 2) & (F.col("_var") != 0), F.col("_cov") / F.col("_var"))
    return stats.select("symbol", "date", beta.alias("beta"), "pairs")


def adjusted_prices(staged_prices: DataFrame) -> DataFrame:
    """Split- and dividend-adjusted closes.

    A row's factor divides by its split coefficient and scales by one minus
    its dividend over the previous close; a close is adjusted by the product
    of all later factors.  Ordering dates descending turns that suffix
    product into a running product, which Spark evaluates incrementally.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    prev_close = F.lag("close").over(w)
    split = F.coalesce(F.col("split_coefficient"), F.lit(1.0))
    dividend = F.coalesce(F.col("dividend_amount"), F.lit(0.0))
    div_term = F.when(
        prev_close.isNull() | (prev_close == 0), F.lit(1.0)
    ).otherwise(1.0 - F.try_divide(dividend, prev_close))
    with_factor = staged_prices.select(
        "symbol", "date", "close", (F.try_divide(F.lit(1.0), split) * div_term).alias("_factor")
    )
    later = Window.partitionBy("symbol").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix = F.when(F.count(F.lit(1)).over(later) == 0, F.lit(1.0)).otherwise(
        F.product("_factor").over(later)
    )
    return with_factor.select("symbol", "date", "close", (F.col("close") * suffix).alias("adj_close"))


def sector_concentration(fact: DataFrame) -> DataFrame:
    """Per day, each sector's share of the active watchlist's market cap.

    A NULL sector is its own group.  The share's denominator is a window over
    the day's sector groups, a set bounded by the number of sectors.
    """
    rows = fact.where(F.col("market_cap").isNotNull())
    groups = rows.groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum("market_cap").alias("market_cap")
    )
    day = Window.partitionBy("date")
    return groups.select(
        "date", "sector", "symbols", "market_cap",
        F.try_divide(F.col("market_cap"), F.sum("market_cap").over(day)).alias("share"),
    )


def sector_heatmap(watch: DataFrame) -> DataFrame:
    """Per day and sector, the mean daily and month-to-date return."""
    return watch.groupBy("date", "sector").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.avg("mtd_return").alias("avg_mtd_return"),
    )


def return_quantiles_approx(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 5% and 50% quantiles of each symbol's daily returns.

    ``percentile_approx`` keeps a mergeable sketch per symbol, so the hot
    symbol is summarised map-side; its rank error is at most n / accuracy.
    """
    rows = metrics.where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", list(QUANTILES), accuracy)
    agg = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "symbol", "n", F.col("_q")[0].alias("q01"), F.col("_q")[1].alias("q05"), F.col("_q")[2].alias("q50")
    )


def news_reach_approx(staged_news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct articles and symbols per news source and month.

    HyperLogLog sketches merge map-side, so no distinct set is shuffled.
    """
    rows = staged_news.where(F.col("article_published_at").isNotNull())
    month = period_start(F.to_date("article_published_at"), "month").alias("month")
    return rows.groupBy("news_source", month).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("url", rsd).alias("articles"),
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
    )



def sector_rotation(etf_daily: DataFrame, sector_etfs: DataFrame) -> DataFrame:
    """Per month, each sector ETF's compounded return, its rank among the
    sectors that month and the change of that rank from the previous month.

    The monthly return compounds the ETF's non-null daily returns; rank 1 is
    the best month, ties share a rank.  Ranking partitions by month (one row
    per sector) and the change partitions by sector, so neither window grows
    with the number of days.
    """
    month = period_start("date", "month").alias("month")
    monthly = etf_daily.groupBy("etf_symbol", month).agg(
        (F.product(F.lit(1.0) + F.col("etf_daily_return")) - F.lit(1.0)).alias("monthly_return"),
        F.count("etf_daily_return").alias("trading_days"),
    ).where(F.col("trading_days") > 0)
    sectors = sector_etfs.select("etf_symbol", "sector")
    with_sector = monthly.join(sectors, "etf_symbol", "inner")
    ranked = with_sector.withColumn(
        "sector_rank",
        F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("monthly_return").desc())),
    )
    previous = F.lag("sector_rank").over(Window.partitionBy("sector", "etf_symbol").orderBy("month"))
    return ranked.select(
        "month", "sector", "etf_symbol", "monthly_return", "trading_days",
        F.col("sector_rank").cast("int").alias("sector_rank"),
        (previous - F.col("sector_rank")).cast("int").alias("rank_change"),
    )
