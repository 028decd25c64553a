"""Ingest of chosen symbols and endpoints against counts over all documents."""

from __future__ import annotations

import os
from quoteflow.plans.ingest import requested


def test_requests_of_two_lists(spark):
    got = requested(spark, " aa, AA,,b ,", "rsi, prices,technicals ,daily_prices,Prices,economic")
    series = [(e, "_none") for e in ("inflation", "real_gdp", "unemployment")]
    assert sorted(map(tuple, got.collect())) == sorted([(e, s) for e in ("daily_prices", "rsi", "macd", "adx", "bbands") for s in ("AA", "B")] + series)
    assert requested(spark, ",", "news").count() == requested(spark, "A", "none").count() == 0
