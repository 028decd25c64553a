"""Staging: typed views of the raw keyed tables.

Each staged table first keeps the latest delivery per raw key (greatest
``loaded_at``, then ``source_s3_key``, then ``record``), then parses the JSON
record once and types its fields.  Numbers treat the vendor's sentinels as
NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions import (
    blank_numeric,
    json_map,
    parse_compact_timestamp,
    parse_date,
    sentinel_numeric,
    utc_date,
)
from quoteflow.operators import latest_per_key

DELIVERY_ORDER = ["loaded_at", "source_s3_key", "record"]

# Technical indicator endpoints, each with (indicator name, record key) pairs.
TECHNICAL_FIELDS: dict[str, list[tuple[str, str]]] = {
    "rsi": [("rsi", "RSI")],
    "macd": [("macd", "MACD"), ("macd_signal", "MACD_Signal"), ("macd_hist", "MACD_Hist")],
    "adx": [("adx", "ADX")],
    "bbands": [
        ("bb_upper", "Real Upper Band"),
        ("bb_middle", "Real Middle Band"),
        ("bb_lower", "Real Lower Band"),
    ],
}
INDICATORS = [name for fields in TECHNICAL_FIELDS.values() for name, _ in fields]

# Overview record keys read as numbers, with their staged names.
OVERVIEW_NUMBERS = [
    ("market_cap", "MarketCapitalization"),
    ("pe_ratio", "PERatio"),
    ("peg_ratio", "PEGRatio"),
    ("book_value", "BookValue"),
    ("eps", "EPS"),
    ("dividend_per_share", "DividendPerShare"),
    ("dividend_yield", "DividendYield"),
    ("beta", "Beta"),
    ("profit_margin", "ProfitMargin"),
    ("week_52_high", "52WeekHigh"),
    ("week_52_low", "52WeekLow"),
]
OVERVIEW_TEXT = [
    ("company_name", "Name"),
    ("sector", "Sector"),
    ("industry", "Industry"),
    ("exchange", "Exchange"),
    ("currency", "Currency"),
    ("country", "Country"),
]

MACRO_INDICATORS = ["real_gdp", "inflation", "unemployment"]


def latest_delivery(raw: DataFrame, keys: list[str]) -> DataFrame:
    """The latest delivery per raw key; columns unchanged, record unparsed."""
    return latest_per_key(raw, keys, DELIVERY_ORDER)


def stage_prices(price_rows: DataFrame) -> DataFrame:
    """Typed daily bars, one per (symbol, date).

    Volume is ``6. volume`` in the adjusted layout, else ``5. volume``; the
    adjusted-feed fields are NULL when absent.
    """
    rows = latest_delivery(price_rows, ["symbol", "date"])
    m = json_map("record")
    rec = rows.select("symbol", "date", m.alias("m"), "source_s3_key", "loaded_at")

    def num(key: str) -> F.Column:
        return sentinel_numeric(F.col("m")[key])

    return rec.select(
        "symbol",
        parse_date("date").alias("date"),
        num("1. open").alias("open"),
        num("2. high").alias("high"),
        num("3. low").alias("low"),
        num("4. close").alias("close"),
        F.coalesce(num("6. volume"), num("5. volume")).alias("volume"),
        num("5. adjusted close").alias("adjusted_close"),
        num("7. dividend amount").alias("dividend_amount"),
        num("8. split coefficient").alias("split_coefficient"),
        "source_s3_key",
        "loaded_at",
    )


def _technical_items() -> F.Column:
    """Per endpoint, the array of (indicator, value) items of one record."""
    m = F.col("m")
    expr = None
    for endpoint, fields in TECHNICAL_FIELDS.items():
        items = F.array(
            *[
                F.struct(F.lit(name).alias("indicator"), sentinel_numeric(m[key]).alias("value"))
                for name, key in fields
            ]
        )
        cond = F.col("endpoint") == endpoint
        expr = F.when(cond, items) if expr is None else expr.when(cond, items)
    return expr


def stage_technicals(indicator_rows: DataFrame) -> DataFrame:
    """Fetched indicators as a long series, one row per symbol, date and indicator.

    Each kept record fans out to its endpoint's fixed indicators in one pass
    (no per-indicator re-scan); NULL values keep their rows.
    """
    rows = latest_delivery(indicator_rows, ["endpoint", "symbol", "date"])
    rec = rows.select("endpoint", "symbol", "date", json_map("record").alias("m"))
    long = rec.select("symbol", "date", F.inline(_technical_items()))
    return long.select("symbol", parse_date("date").alias("date"), "indicator", "value")


def pivot_technicals(indicator_rows: DataFrame) -> DataFrame:
    """Wide technicals: one row per (symbol, date) with the eight indicators.

    Deduplication and the pivot share one aggregation on (symbol, date): for
    each endpoint the winning record is ``max_by`` over the delivery order,
    so the long form is never materialised and there is a single shuffle.
    """
    known = indicator_rows.where(F.col("endpoint").isin(*TECHNICAL_FIELDS))
    order = F.struct(*DELIVERY_ORDER)
    aggs = [
        F.max_by(
            F.when(F.col("endpoint") == e, F.col("record")),
            F.when(F.col("endpoint") == e, order),
        ).alias(f"_{e}")
        for e in TECHNICAL_FIELDS
    ]
    wide = known.groupBy("symbol", "date").agg(*aggs)
    cols = []
    for endpoint, fields in TECHNICAL_FIELDS.items():
        m = json_map(F.col(f"_{endpoint}"))
        cols += [sentinel_numeric(m[key]).alias(name) for name, key in fields]
    return wide.select("symbol", parse_date("date").alias("date"), *cols)


def stage_overview(overview_loads: DataFrame) -> DataFrame:
    """Typed fundamentals, one row per distinct overview load.

    Text fields are copied unchanged (no trimming or case change).
    """
    rows = overview_loads.distinct()
    rec = rows.select("symbol", json_map("record").alias("m"), "source_s3_key", "loaded_at")
    m = F.col("m")
    return rec.select(
        "symbol",
        *[m[key].alias(name) for name, key in OVERVIEW_TEXT],
        *[sentinel_numeric(m[key]).alias(name) for name, key in OVERVIEW_NUMBERS],
        "source_s3_key",
        "loaded_at",
    )


def latest_overview(overview_loads: DataFrame) -> DataFrame:
    """Each symbol's most recent overview load (ties: greatest lineage key)."""
    rows = latest_per_key(overview_loads, ["symbol"], DELIVERY_ORDER)
    staged = stage_overview(rows)
    return staged.select(
        "symbol", "company_name", "sector", "industry", "market_cap", "beta", "loaded_at"
    )


def stage_earnings(earnings_rows: DataFrame) -> DataFrame:
    """Typed earnings reports, one per (symbol, fiscal date, report type).

    EPS, estimate, surprise and its percentage are read as given, never
    derived; a blank report date is NULL.
    """
    rows = latest_delivery(earnings_rows, ["symbol", "fiscal_date_ending", "report_type"])
    rec = rows.select(
        "symbol", "fiscal_date_ending", "report_type", json_map("record").alias("m"),
        "source_s3_key", "loaded_at",
    )
    m = F.col("m")
    return rec.select(
        "symbol",
        parse_date("fiscal_date_ending").alias("fiscal_date_ending"),
        "report_type",
        parse_date(F.nullif(m["reportedDate"], F.lit(""))).alias("reported_date"),
        sentinel_numeric(m["reportedEPS"]).alias("reported_eps"),
        sentinel_numeric(m["estimatedEPS"]).alias("estimated_eps"),
        sentinel_numeric(m["surprise"]).alias("surprise"),
        sentinel_numeric(m["surprisePercentage"]).alias("surprise_percentage"),
        "source_s3_key",
        "loaded_at",
    )


def reported_earnings(staged_earnings: DataFrame) -> DataFrame:
    """Quarterly reports that carry a report date: the as-of join's events."""
    kept = staged_earnings.where(
        (F.col("report_type") == "quarterly") & F.col("reported_date").isNotNull()
    )
    return kept.select(
        "symbol", "fiscal_date_ending", "reported_date", "reported_eps",
        "estimated_eps", "surprise", "surprise_percentage",
    )


_TICKER = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("relevance_score", T.StringType()),
        T.StructField("ticker_sentiment_score", T.StringType()),
    ]
)
NEWS_FIELDS = T.StructType(
    [
        T.StructField("time_published", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("overall_sentiment_score", T.StringType()),
        T.StructField("overall_sentiment_label", T.StringType()),
        T.StructField("ticker_sentiment", T.ArrayType(_TICKER)),
    ]
)


def own_ticker_score(tickers: F.Column, symbol: F.Column) -> F.Column:
    """Score of the symbol's own most relevant ticker entry.

    Entries whose ticker equals ``symbol`` exactly are folded left to right,
    keeping the highest relevance (an empty relevance ranks last, ties keep the
    earlier entry).  No explode and no shuffle: it is one expression per row.
    """
    own = F.filter(tickers, lambda e: e["ticker"] == symbol)
    scored = F.transform(
        own,
        lambda e: F.struct(
            blank_numeric(e["relevance_score"]).alias("rel"),
            blank_numeric(e["ticker_sentiment_score"]).alias("score"),
        ),
    )
    empty = F.lit(None).cast("struct<rel:double,score:double>")

    def better(acc, e):
        take = acc.isNull() | (
            e["rel"].isNotNull() & (acc["rel"].isNull() | (e["rel"] > acc["rel"]))
        )
        return F.when(take, e).otherwise(acc)

    best = F.aggregate(scored, empty, better)
    return best["score"]


def typed_news(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each raw row as a typed article, with the columns named in ``keep``."""
    rec = rows.select(
        "symbol", "url", F.from_json("record", NEWS_FIELDS).alias("n"),
        "source_s3_key", "loaded_at", *keep,
    )
    n = F.col("n")
    return rec.select(
        "symbol",
        "url",
        parse_compact_timestamp(n["time_published"]).alias("article_published_at"),
        n["title"].alias("title"),
        n["source"].alias("news_source"),
        sentinel_numeric(n["overall_sentiment_score"]).alias("overall_sentiment_score"),
        n["overall_sentiment_label"].alias("overall_sentiment_label"),
        own_ticker_score(n["ticker_sentiment"], F.col("symbol")).alias("ticker_sentiment_score"),
        "source_s3_key",
        "loaded_at",
        *keep,
    )


def stage_news(news_rows: DataFrame) -> DataFrame:
    """Typed articles per requested symbol, one per (symbol, url)."""
    return typed_news(latest_delivery(news_rows, ["symbol", "url"]))


def daily_sentiment(staged_news: DataFrame) -> DataFrame:
    """Article count and mean sentiment per symbol and UTC publication date.

    The count includes unscored articles; undated articles are dropped.  A
    partial aggregate runs before the shuffle, so the hot symbol sends one
    row per date per task.
    """
    dated = staged_news.where(F.col("article_published_at").isNotNull())
    return dated.groupBy("symbol", utc_date("article_published_at").alias("date")).agg(
        F.avg("ticker_sentiment_score").alias("avg_ticker_sentiment"),
        F.avg("overall_sentiment_score").alias("avg_overall_sentiment"),
        F.count(F.lit(1)).alias("article_count"),
    )


def stage_macro(macro_rows: DataFrame) -> DataFrame:
    """Three macro series as one long typed table, one row per period."""
    rows = latest_delivery(macro_rows, ["indicator", "date"])
    m = json_map("record")
    return rows.select(
        "indicator",
        parse_date("date").alias("period_date"),
        sentinel_numeric(m["value"]).alias("value"),
    )
