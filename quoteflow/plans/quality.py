"""Data-quality checks.  Each returns its violating rows; none means pass.

Row checks scan their table once; key checks are one aggregation; the
relationship check is an anti join.  ``quality_gate`` counts every check's
rows and reports freshness, which never fails the gate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import row_key, utc_date

ACCEPTED_INDICATORS = ["rsi", "macd", "macd_signal", "macd_hist", "adx", "bb_upper", "bb_middle", "bb_lower"]
ACCEPTED_REPORT_TYPES = ["annual", "quarterly"]
ACCEPTED_SENTIMENT_LABELS = ["Bearish", "Somewhat-Bearish", "Neutral", "Somewhat-Bullish", "Bullish"]

# Freshness thresholds of the price feed, in hours.
FRESHNESS_WARN_HOURS = 36.0
FRESHNESS_ERROR_HOURS = 72.0

DEFAULT_AS_OF = dt.date(2025, 12, 15)


def nulls_in(df: DataFrame, model: str, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with a NULL in any of ``columns``: (model, column_name, row_key)."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    found = F.filter(flags, lambda x: x.isNotNull())
    rows = df.select(row_key(*keys).alias("row_key"), found.alias("_cols"))
    rows = rows.where(F.size("_cols") > 0)
    return rows.select(
        F.lit(model).alias("model"), F.explode("_cols").alias("column_name"), "row_key"
    )


def check_not_null(models: dict[str, tuple[DataFrame, Sequence[str], Sequence[str]]]) -> DataFrame:
    """NULLs in required columns.  ``models`` maps a name to (df, columns, keys)."""
    parts = [nulls_in(df, name, cols, keys) for name, (df, cols, keys) in models.items()]
    return _union(parts)


def repeated_keys(df: DataFrame, model: str, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once: (model, row_key, occurrences)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    dup = counts.where(F.col("occurrences") > 1)
    return dup.select(F.lit(model).alias("model"), row_key(*keys).alias("row_key"), "occurrences")


def check_unique_grain(grains: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Repeated composite keys of every listed table."""
    return _union([repeated_keys(df, name, keys) for name, (df, keys) in grains.items()])


def unaccepted(df: DataFrame, model: str, column: str, values: Sequence[str]) -> DataFrame:
    """Values outside ``values`` (exact match; NULL passes) with their row counts."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    counts = bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences"
    )


def check_accepted_values(lists: Sequence[tuple[DataFrame, str, str, Sequence[str]]]) -> DataFrame:
    """Every (df, model, column, values) rule's offending values."""
    return _union([unaccepted(df, model, col, vals) for df, model, col, vals in lists])


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str, label: str) -> DataFrame:
    """Non-NULL child values missing from the parent, with their child row counts."""
    keys = parent.select(F.col(field).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    missing = values.join(keys, "_k", "left_anti")
    return missing.select(
        F.lit(label).alias("column_name"), F.col("_k").cast("string").alias("value"), "occurrences"
    )


def check_relationships(fact: DataFrame, securities: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact symbols missing from the security dimension and dates from the date one."""
    return orphans(fact, "symbol", securities, "symbol", "symbol").unionByName(
        orphans(fact, "date", dates, "date_day", "date")
    )


def out_of_range(
    df: DataFrame, rule: str, column: str, ok: Column, date: Column
) -> DataFrame:
    """Rows whose non-NULL ``column`` fails ``ok``: (rule, symbol, date, value)."""
    value = F.col(column)
    bad = df.where(value.isNotNull() & ~F.coalesce(ok, F.lit(False)))
    return bad.select(
        F.lit(rule).alias("rule"), "symbol", date.alias("date"), value.cast("double").alias("value")
    )


def check_range(fact: DataFrame, staged_overview: DataFrame) -> DataFrame:
    """Positive close, RSI within 0-100, non-negative counts and dividend yields."""
    d = F.col("date")
    return _union(
        [
            out_of_range(fact, "close_positive", "close", F.col("close") > 0, d),
            out_of_range(fact, "rsi_0_100", "rsi", F.col("rsi").between(0, 100), d),
            out_of_range(fact, "article_count_nonneg", "article_count", F.col("article_count") >= 0, d),
            out_of_range(
                staged_overview, "dividend_yield_nonneg", "dividend_yield",
                F.col("dividend_yield") >= 0, utc_date("loaded_at"),
            ),
        ]
    )


def ohlc_contradicts() -> Column:
    """Whether a bar's high and low contradict its open, its close or each other.

    Five separate comparisons, so a NULL in one field does not hide another
    field's violation (``greatest``/``least`` would skip NULLs differently).
    """
    h, lo, o, c = F.col("high"), F.col("low"), F.col("open"), F.col("close")
    tests = [h < lo, h < o, h < c, lo > o, lo > c]
    bad = F.lit(False)
    for t in tests:
        bad = bad | F.coalesce(t, F.lit(False))
    return bad


def check_ohlc(staged_prices: DataFrame) -> DataFrame:
    """Bars that :func:`ohlc_contradicts` finds."""
    return staged_prices.where(ohlc_contradicts()).select("symbol", "date", "open", "high", "low", "close")


def bar_faults(as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """All reasons for which a bar can't be published, as an array."""
    close = F.col("close")
    reasons = {
        "no close": close.isNull(),
        "close not positive": close <= 0,
        "ohlc": ohlc_contradicts(),
        "future": F.col("date") > F.lit(as_of),
    }
    return F.array_compact(F.array(*[F.when(bad, F.lit(reason)) for reason, bad in reasons.items()]))


def check_volume(staged_prices: DataFrame) -> DataFrame:
    """Bars with a missing or negative volume: (rule, symbol, date, volume)."""
    v = F.col("volume")
    rule = F.when(v.isNull(), F.lit("volume_present")).when(v < 0, F.lit("volume_nonneg"))
    flagged = staged_prices.select(rule.alias("rule"), "symbol", "date", v.cast("double").alias("volume"))
    return flagged.where(F.col("rule").isNotNull())


def check_accepted_sectors(latest_overviews: DataFrame, sector_etfs: DataFrame) -> DataFrame:
    """Sectors of the latest overviews that the sector map does not list.

    Such symbols get no sector ETF return in the fact; the map is matched by
    exact text, so a renamed sector shows up here.
    """
    return orphans(latest_overviews, "sector", sector_etfs, "sector", "sector")


def check_no_future_dates(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Fact rows dated after ``as_of``."""
    return fact.where(F.col("date") > F.lit(as_of)).select("symbol", "date")


def check_no_fabricated_sentiment(fact: DataFrame) -> DataFrame:
    """Fact rows with a ticker score on a day without articles."""
    rows = fact.where((F.col("article_count") == 0) & F.col("avg_ticker_sentiment").isNotNull())
    return rows.select("symbol", "date", "avg_ticker_sentiment")


def fact_rules(as_of: dt.date = DEFAULT_AS_OF) -> dict[str, Column]:
    """Conditions that a fact row violates, by rule, for counting in the pass that writes the fact."""
    breaks = lambda holds: F.coalesce(~holds, F.lit(False))  # a null passes
    return {
        "close_present": F.col("close").isNull(),
        "article_count_present": F.col("article_count").isNull(),
        "close_positive": breaks(F.col("close") > 0),
        "rsi_0_100": breaks(F.col("rsi").between(0, 100)),
        "article_count_nonneg": breaks(F.col("article_count") >= 0),
        "no_future_dates": breaks(F.col("date") <= F.lit(as_of)),
        "no_fabricated_sentiment": (F.col("article_count") == 0) & F.col("avg_ticker_sentiment").isNotNull(),
    }


def check_no_overlap(intervals: DataFrame) -> DataFrame:
    """Ordered pairs of versions of one symbol whose half-open intervals overlap.

    Pairs are only formed among versions that overlap some other version: a
    per-symbol window flags a version when an earlier one ends after it
    starts or the next one starts before it ends.  A well-formed history flags
    nothing, so the self join never enumerates all pairs of a symbol.
    """
    w = Window.partitionBy("symbol").orderBy("valid_from")
    earlier_end = F.max("valid_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("valid_from").over(w)
    v = intervals.select(
        "symbol", "valid_from", "valid_to",
        earlier_end.alias("_earlier_end"), next_start.alias("_next_start"),
    )
    flagged = v.where(
        F.coalesce(F.col("_earlier_end") > F.col("valid_from"), F.lit(False))
        | F.coalesce(F.col("_next_start") < F.col("valid_to"), F.lit(False))
    ).select("symbol", "valid_from", "valid_to")
    a = flagged.alias("a")
    b = flagged.alias("b")
    cond = (
        (F.col("a.symbol") == F.col("b.symbol"))
        & (F.col("a.valid_from") != F.col("b.valid_from"))
        & (F.col("a.valid_from") < F.col("b.valid_to"))
        & (F.col("b.valid_from") < F.col("a.valid_to"))
    )
    pairs = a.join(b, cond, "inner")
    return pairs.select(
        F.col("a.symbol").alias("symbol"),
        F.col("a.valid_from").alias("a_valid_from"),
        F.col("b.valid_from").alias("b_valid_from"),
    )


def source_freshness(raw: DataFrame, now: dt.datetime | None = None, column: str = "loaded_at") -> DataFrame:
    """One row: newest load time, its age in hours and pass / warn / error.

    ``now`` defaults to the newest load plus 48 hours.  It reports only.
    """
    newest = raw.agg(F.max(column).alias("max_loaded_at"))
    now_col = (
        F.col("max_loaded_at") + F.expr("INTERVAL 48 HOURS")
        if now is None
        else F.lit(now).cast("timestamp")
    )
    age = (F.unix_micros(now_col) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(3.6e9)
    out = newest.select("max_loaded_at", age.alias("age_hours"))
    status = (
        F.when(F.col("age_hours") > FRESHNESS_ERROR_HOURS, "error")
        .when(F.col("age_hours") > FRESHNESS_WARN_HOURS, "warn")
        .otherwise("pass")
    )
    return out.select("max_loaded_at", "age_hours", status.alias("status"))


def gate_counts(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its failure count and pass / fail status."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")
        for name, df in checks.items()
    ]
    counts = _union(parts)
    return counts.select(
        "check_name",
        "failures",
        F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status"),
    )


def quality_gate(checks: dict[str, DataFrame], freshness: DataFrame) -> DataFrame:
    """Every check's failures and status, then the freshness status row."""
    fresh = freshness.select(
        F.lit("source_freshness").alias("check_name"),
        F.lit(0).cast("bigint").alias("failures"),
        "status",
    )
    return gate_counts(checks).unionByName(fresh)


class QualityGateError(RuntimeError):
    """A declared check failed, so downstream tables must not be published."""


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
