"""Every data-quality check fires on planted violations and stays quiet on
clean rows, and the gate reports them.

All rows here are made up for the tests; each planted row breaks exactly one
rule so the expected findings can be listed by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quoteflow.plans import quality

D1, D2, D3 = dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 5)

FACT_SCHEMA = "symbol string, date date, close double, rsi double, article_count int, avg_ticker_sentiment double"


def _fact(spark):
    rows = [
        ("AAA", D1, 10.0, 55.0, 2, 0.3),  # clean
        ("AAA", D2, -1.0, 50.0, 0, None),  # negative close
        ("AAA", D3, 11.0, 120.0, 0, 0.2),  # RSI out of range, sentiment without articles
        ("BBB", D1, None, None, 1, 0.1),  # null close
        ("ZZZ", dt.date(2030, 1, 1), 5.0, 40.0, 0, None),  # unknown symbol, future date
    ]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_not_null_lists_each_null_column(spark):
    fact = _fact(spark)
    got = quality.check_not_null({"daily_fact": (fact, ["symbol", "date", "close"], ["symbol", "date"])})
    assert [(r["model"], r["column_name"]) for r in got.collect()] == [("daily_fact", "close")]


def test_unique_grain_counts_repeats(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("A", 2), ("B", 1)], "s string, d int")
    got = quality.check_unique_grain({"t": (df, ["s", "d"])}).collect()
    assert [(r["model"], r["occurrences"]) for r in got] == [("t", 2)]


def test_accepted_values_ignores_null(spark):
    df = spark.createDataFrame([("annual",), ("quarterly",), ("monthly",), (None,), ("monthly",)], "t string")
    got = quality.check_accepted_values([(df, "m", "t", quality.ACCEPTED_REPORT_TYPES)]).collect()
    assert [(r["value"], r["occurrences"]) for r in got] == [("monthly", 2)]


def test_relationships_find_orphans(spark):
    fact = _fact(spark)
    securities = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    dates = spark.createDataFrame([(D1,), (D2,), (D3,)], "date_day date")
    got = sorted((r["column_name"], r["value"]) for r in quality.check_relationships(fact, securities, dates).collect())
    assert got == [("date", "2030-01-01"), ("symbol", "ZZZ")]


def test_range_flags_close_and_rsi(spark):
    overview = spark.createDataFrame(
        [("AAA", -0.5, dt.datetime(2025, 3, 1, 12)), ("BBB", 0.02, dt.datetime(2025, 3, 1, 12))],
        "symbol string, dividend_yield double, loaded_at timestamp",
    )
    got = sorted(r["rule"] for r in quality.check_range(_fact(spark), overview).collect())
    assert got == ["close_positive", "dividend_yield_nonneg", "rsi_0_100"]


def test_ohlc_checks_each_comparison(spark):
    rows = [
        ("A", D1, 10.0, 12.0, 9.0, 11.0),  # clean
        ("A", D2, 10.0, 9.0, 11.0, 10.0),  # high below low
        ("A", D3, 13.0, 12.0, 9.0, 11.0),  # open above high
        ("B", D1, None, 12.0, 9.0, 8.0),  # close below low, open missing
    ]
    prices = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double")
    got = sorted((r["symbol"], r["date"]) for r in quality.check_ohlc(prices).collect())
    assert got == [("A", D2), ("A", D3), ("B", D1)]


def test_future_dates_and_fabricated_sentiment(spark):
    fact = _fact(spark)
    future = [(r["symbol"], r["date"]) for r in quality.check_no_future_dates(fact).collect()]
    assert future == [("ZZZ", dt.date(2030, 1, 1))]
    fabricated = [(r["symbol"], r["date"]) for r in quality.check_no_fabricated_sentiment(fact).collect()]
    assert fabricated == [("AAA", D3)]


def test_overlap_reports_both_orders_of_each_pair(spark):
    far = dt.date(9999, 12, 31)
    rows = [
        ("A", D1, D2),
        ("A", D2, far),  # A is well formed
        ("B", D1, D3),
        ("B", D2, far),  # overlaps the first B version
    ]
    intervals = spark.createDataFrame(rows, "symbol string, valid_from date, valid_to date")
    got = sorted(tuple(r) for r in quality.check_no_overlap(intervals).collect())
    assert got == [("B", D1, D2), ("B", D2, D1)]


def test_freshness_statuses(spark):
    loads = spark.createDataFrame([(dt.datetime(2025, 3, 1, 0),)], "loaded_at timestamp")
    for hours, status in ((10, "pass"), (40, "warn"), (80, "error")):
        now = dt.datetime(2025, 3, 1, 0) + dt.timedelta(hours=hours)
        row = quality.source_freshness(loads, now).first()
        assert row["status"] == status
        assert abs(row["age_hours"] - hours) < 1e-9
    assert quality.source_freshness(loads).first()["status"] == "warn"


def test_gate_fails_on_any_finding_and_never_on_freshness(spark):
    fact = _fact(spark)
    clean = fact.where(F.col("symbol") == "nobody")
    loads = spark.createDataFrame([(dt.datetime(2025, 3, 1, 0),)], "loaded_at timestamp")
    stale = quality.source_freshness(loads, dt.datetime(2025, 4, 1))
    gate = quality.quality_gate(
        {"check_no_future_dates": quality.check_no_future_dates(fact), "empty": clean}, stale
    )
    got = {r["check_name"]: (r["failures"], r["status"]) for r in gate.collect()}
    assert got == {
        "check_no_future_dates": (1, "fail"),
        "empty": (0, "pass"),
        "source_freshness": (0, "error"),
    }


def test_volume_check_flags_missing_and_negative(spark):
    rows = [("A", D1, 100.0), ("A", D2, None), ("B", D1, -5.0), ("B", D2, 0.0)]
    prices = spark.createDataFrame(rows, "symbol string, date date, volume double")
    got = sorted((r["rule"], r["symbol"], r["date"]) for r in quality.check_volume(prices).collect())
    assert got == [("volume_nonneg", "B", D1), ("volume_present", "A", D2)]


def test_accepted_sectors_lists_unmapped_sectors(spark):
    overviews = spark.createDataFrame(
        [("A", "TECHNOLOGY"), ("B", "Technology"), ("C", None), ("D", "TECHNOLOGY")],
        "symbol string, sector string",
    )
    etfs = spark.createDataFrame([("XLK", "TECHNOLOGY")], "etf_symbol string, sector string")
    got = [(r["value"], r["occurrences"]) for r in quality.check_accepted_sectors(overviews, etfs).collect()]
    assert got == [("Technology", 1)]
