"""Dashboard queries over the fact and the marts.

Each takes a mart DataFrame and its parameters; the marts can also be
registered as views for ``spark.sql(text, args=...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.dedupe import latest_row_per_key, top_n_per_key

DEFAULT_SYMBOL = "QZMX"


def security_history(fact: DataFrame, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """One symbol's close, returns, volatility, RSI and sentiment by date."""
    rows = fact.where(F.col("symbol") == symbol)
    return rows.select(
        "date", "close", "daily_return", "return_20d", "volatility_20d", "rsi",
        "avg_ticker_sentiment", "article_count",
    ).orderBy("date")


def latest_fundamentals(fact: DataFrame, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """The symbol's newest fact row that has a market cap (at most one row)."""
    rows = fact.where((F.col("symbol") == symbol) & F.col("market_cap").isNotNull())
    return rows.orderBy(F.col("date").desc()).limit(1).select(
        "date", "sector", "market_cap", "pe_ratio", "dividend_yield", "beta"
    )


def recent_earnings(fact: DataFrame, symbol: str = DEFAULT_SYMBOL, reports: int = 8) -> DataFrame:
    """The symbol's last ``reports`` distinct earnings reports seen in the fact."""
    rows = fact.where((F.col("symbol") == symbol) & F.col("earnings_reported_date").isNotNull())
    distinct = rows.select("earnings_reported_date", "reported_eps", "earnings_surprise_pct").distinct()
    return distinct.orderBy(
        F.col("earnings_reported_date").desc(),
        F.col("reported_eps").desc_nulls_last(),
        F.col("earnings_surprise_pct").desc_nulls_last(),
    ).limit(reports)


def latest_risk(risk: DataFrame) -> DataFrame:
    """Each symbol's newest risk row."""
    newest = latest_row_per_key(risk, ["symbol"], [F.col("date").desc()])
    return newest.select(
        "symbol", "company_name", "sector", "date", "close", "volatility_20d",
        "volatility_60d", "beta", "current_drawdown", "max_drawdown_to_date",
    )


def volatility_trend(risk: DataFrame) -> DataFrame:
    """Both volatilities by symbol and date."""
    return risk.select("symbol", "date", "volatility_20d", "volatility_60d").orderBy("symbol", "date")


def latest_performance(watch: DataFrame) -> DataFrame:
    """Each symbol's newest watchlist performance row."""
    newest = latest_row_per_key(watch, ["symbol"], [F.col("date").desc()])
    return newest.select(
        "symbol", "company_name", "sector", "date", "close", "daily_return", "wtd_return",
        "mtd_return", "ytd_return", "rsi", "avg_ticker_sentiment",
    )


def top_movers(watch: DataFrame) -> DataFrame:
    """All symbols on the table-wide latest date by signed return, NULLs first.

    The latest date is a scalar subquery; there is no limit.
    """
    latest = watch.agg(F.max("date")).scalar()
    rows = watch.where(F.col("date") == latest)
    return rows.select("symbol", "company_name", "daily_return").orderBy(
        F.col("daily_return").desc_nulls_first()
    )


def news_window(
    staged_news: DataFrame,
    start: str = "2025-10-01",
    end: str = "2025-12-31",
    articles: int = 1000,
) -> DataFrame:
    """Per symbol, the newest ``articles`` articles published from start to end.

    The range is inclusive of the whole end day in UTC; ties at the boundary
    go to the smaller url.  The per-symbol limit is applied per task before the
    shuffle, so the hot symbol ships at most ``articles`` rows per task.
    """
    ts = F.col("article_published_at")
    lo = F.to_timestamp(F.lit(f"{start} 00:00:00"))
    hi = F.to_timestamp(F.lit(f"{end} 23:59:59"))
    rows = staged_news.where(ts.isNotNull() & (ts >= lo) & (ts <= hi))
    newest = top_n_per_key(rows, ["symbol"], [ts.desc(), F.col("url").asc()], articles)
    return newest.select("symbol", "url", "article_published_at")
