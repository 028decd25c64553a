"""Dashboard queries without SQL, against plain-Python evaluations over the
fact and the risk mart they read."""

from __future__ import annotations

from quoteflow import jobs
from quoteflow.catalog import MarketData
from quoteflow.plans import reports
from tests.compare import data_dir, differences, normalised, spark_rows

SYMBOL = reports.DEFAULT_SYMBOL


def test_latest_fundamentals(spark):
    root = data_dir("sf0.01")
    fact = [r for r in MarketData(spark, root).daily_fact.collect() if r["symbol"] == SYMBOL]
    with_cap = [r for r in fact if r["market_cap"] is not None]
    want = []
    if with_cap:
        r = max(with_cap, key=lambda x: x["date"])
        want = [(r["date"], r["sector"], r["market_cap"], r["pe_ratio"], r["dividend_yield"], r["beta"])]
    got = spark_rows(jobs.latest_fundamentals(spark, root))
    assert not differences(got, normalised(want))


def test_recent_earnings(spark):
    root = data_dir("sf0.01")
    fact = [r for r in MarketData(spark, root).daily_fact.collect() if r["symbol"] == SYMBOL]
    tuples = {
        (r["earnings_reported_date"], r["reported_eps"], r["earnings_surprise_pct"])
        for r in fact
        if r["earnings_reported_date"] is not None
    }

    def desc_nulls_last(v):
        return (v is None, -(v or 0.0))

    ordered = sorted(
        tuples, key=lambda t: (-t[0].toordinal(), desc_nulls_last(t[1]), desc_nulls_last(t[2]))
    )
    got = spark_rows(jobs.recent_earnings(spark, root))
    assert not differences(got, normalised(ordered[:8]))


def test_volatility_trend_projects_every_risk_row_in_order(spark):
    root = data_dir("sf0.01")
    risk = MarketData(spark, root).risk_monitor.collect()
    want = sorted(
        ((r["symbol"], r["date"], r["volatility_20d"], r["volatility_60d"]) for r in risk),
        key=lambda t: (t[0], t[1]),
    )
    got = [tuple(r) for r in jobs.volatility_trend(spark, root).collect()]
    assert [(g[0], g[1]) for g in got] == [(w[0], w[1]) for w in want]
    assert not differences(normalised(got), normalised(want))
