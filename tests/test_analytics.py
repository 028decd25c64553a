"""Computed analytics against plain-Python evaluations of their definitions.

Each test reads the staged inputs the query reads, recomputes the answer row
by row in Python, and compares it with the Spark result.
"""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest

from quoteflow import jobs
from quoteflow.catalog import MarketData
from tests.compare import data_dir, differences, normalised, spark_rows

SCALES = ["sf0.01", "odd"]


def _series(df, value_cols):
    """Rows of ``df`` grouped by symbol, in date order."""
    out = defaultdict(list)
    for r in df.select("symbol", "date", *value_cols).collect():
        out[r["symbol"]].append(r)
    for rows in out.values():
        rows.sort(key=lambda r: r["date"])
    return out


def _closes(spark, root):
    staged = jobs.stage_prices(spark, root).where("close is not null")
    return _series(staged, ["close"])


@pytest.mark.parametrize("scale", SCALES)
def test_computed_rsi(spark, scale):
    root = data_dir(scale)
    want = []
    for sym, rows in _closes(spark, root).items():
        closes = [r["close"] for r in rows]
        changes = [b - a for a, b in zip(closes, closes[1:])]
        avg_g = avg_l = None
        for i, ch in enumerate(changes, start=1):
            if i < 14:
                continue
            if i == 14:
                avg_g = sum(max(c, 0.0) for c in changes[:14]) / 14
                avg_l = sum(max(-c, 0.0) for c in changes[:14]) / 14
            else:
                avg_g = (avg_g * 13 + max(ch, 0.0)) / 14
                avg_l = (avg_l * 13 + max(-ch, 0.0)) / 14
            if avg_l == 0:
                rsi = 50.0 if avg_g == 0 else 100.0
            else:
                rsi = 100 - 100 / (1 + avg_g / avg_l)
            want.append((sym, rows[i]["date"], rsi))
    got = spark_rows(jobs.computed_rsi(spark, root))
    assert want, "the test tables should give some RSI rows"
    assert not differences(got, normalised(want))


def _ema(values, n):
    a = 2 / (n + 1)
    out, prev = [], None
    for v in values:
        prev = v if prev is None else a * v + (1 - a) * prev
        out.append(prev)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_computed_macd(spark, scale):
    root = data_dir(scale)
    want = []
    for sym, rows in _closes(spark, root).items():
        closes = [r["close"] for r in rows]
        macd = [f - s for f, s in zip(_ema(closes, 12), _ema(closes, 26))]
        sig = _ema(macd, 9)
        for r, m, s in zip(rows, macd, sig):
            want.append((sym, r["date"], m, s, m - s))
    got = spark_rows(jobs.computed_macd(spark, root))
    assert not differences(got, normalised(want))


@pytest.mark.parametrize("scale", SCALES)
def test_computed_bollinger(spark, scale):
    root = data_dir(scale)
    want = []
    for sym, rows in _closes(spark, root).items():
        closes = [r["close"] for r in rows]
        for i in range(19, len(closes)):
            win = closes[i - 19 : i + 1]
            mid = sum(win) / 20
            sd = statistics.pstdev(win)
            want.append((sym, rows[i]["date"], mid + 2 * sd, mid, mid - 2 * sd))
    got = spark_rows(jobs.computed_bollinger(spark, root))
    assert not differences(got, normalised(want))


@pytest.mark.parametrize("scale", SCALES)
def test_computed_adx_is_bounded_and_per_close_row(spark, scale):
    root = data_dir(scale)
    got = jobs.computed_adx(spark, root).collect()
    keys = [(r["symbol"], r["date"]) for r in got]
    assert len(keys) == len(set(keys))
    for r in got:
        if r["adx"] is not None and not math.isnan(r["adx"]):
            assert 0.0 <= r["adx"] <= 100.0


@pytest.mark.parametrize("scale", SCALES)
def test_rolling_beta(spark, scale):
    root = data_dir(scale)
    metrics = jobs.price_metrics(spark, root)
    series = _series(metrics, ["daily_return"])
    index = {r["date"]: r["daily_return"] for r in series.get("QZSP", [])}
    want = []
    for sym, rows in series.items():
        if sym == "QZSP":
            continue
        for i, r in enumerate(rows):
            pairs = [
                (x["daily_return"], index.get(x["date"]))
                for x in rows[max(0, i - 251) : i + 1]
                if x["daily_return"] is not None and index.get(x["date"]) is not None
            ]
            beta = None
            if len(pairs) >= 2:
                ms = sum(p[0] for p in pairs) / len(pairs)
                mx = sum(p[1] for p in pairs) / len(pairs)
                cov = sum((p[0] - ms) * (p[1] - mx) for p in pairs) / (len(pairs) - 1)
                var = sum((p[1] - mx) ** 2 for p in pairs) / (len(pairs) - 1)
                beta = cov / var if var != 0 else None
            want.append((sym, r["date"], beta, len(pairs)))
    got = spark_rows(jobs.rolling_beta(spark, root))
    assert not differences(got, normalised(want))


@pytest.mark.parametrize("scale", SCALES)
def test_adjusted_prices(spark, scale):
    root = data_dir(scale)
    staged = jobs.stage_prices(spark, root)
    series = _series(staged, ["close", "split_coefficient", "dividend_amount"])
    want = []
    for sym, rows in series.items():
        factors = []
        for k, r in enumerate(rows):
            split = r["split_coefficient"] if r["split_coefficient"] is not None else 1.0
            div = r["dividend_amount"] if r["dividend_amount"] is not None else 0.0
            prev = rows[k - 1]["close"] if k > 0 else None
            term = 1.0 if (prev is None or prev == 0) else 1.0 - div / prev
            factors.append((1.0 / split if split != 0 else None, term))
        for t, r in enumerate(rows):
            adj = r["close"]
            for inv_split, term in factors[t + 1 :]:
                if adj is None or inv_split is None:
                    adj = None
                    break
                adj *= inv_split * term
            want.append((sym, r["date"], r["close"], adj))
    got = spark_rows(jobs.adjusted_prices(spark, root))
    assert not differences(got, normalised(want))


@pytest.mark.parametrize("scale", SCALES)
def test_return_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    series = _series(jobs.price_metrics(spark, root), ["daily_return"])
    got = {r["symbol"]: r for r in jobs.return_quantiles_approx(spark, root).collect()}
    expected_symbols = {s for s, rows in series.items() if any(r["daily_return"] is not None for r in rows)}
    assert set(got) == expected_symbols
    for sym in expected_symbols:
        values = sorted(r["daily_return"] for r in series[sym] if r["daily_return"] is not None)
        n = len(values)
        assert got[sym]["n"] == n
        for p, col in ((0.01, "q01"), (0.05, "q05"), (0.5, "q50")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[sym][col]]
            assert ranks, f"{sym} {col} is not one of the symbol's values"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_news_reach_within_five_percent(spark, scale):
    root = data_dir(scale)
    news = jobs.stage_news(spark, root).where("article_published_at is not null").collect()
    groups = defaultdict(lambda: [0, set(), set()])
    for r in news:
        ts = r["article_published_at"]
        key = (r["news_source"], ts.date().replace(day=1))
        g = groups[key]
        g[0] += 1
        g[1].add(r["url"])
        g[2].add(r["symbol"])
    got = {(r["news_source"], r["month"]): r for r in jobs.news_reach_approx(spark, root).collect()}
    assert set(got) == set(groups)
    for key, (rows, urls, symbols) in groups.items():
        assert got[key]["rows"] == rows
        assert abs(got[key]["articles"] - len(urls)) <= 0.05 * len(urls)
        assert abs(got[key]["symbols"] - len(symbols)) <= 0.05 * len(symbols)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_sector_concentration_and_heatmap(spark, scale):
    root = data_dir(scale)
    fact = jobs.daily_fact(spark, root).where("market_cap is not null").collect()
    totals = defaultdict(float)
    groups = defaultdict(lambda: [0, 0.0])
    for r in fact:
        groups[(r["date"], r["sector"])][0] += 1
        groups[(r["date"], r["sector"])][1] += r["market_cap"]
        totals[r["date"]] += r["market_cap"]
    want = [
        (d, s, n, cap, cap / totals[d] if totals[d] else None) for (d, s), (n, cap) in groups.items()
    ]
    got = spark_rows(jobs.sector_concentration(spark, root))
    assert not differences(got, normalised(want))

    watch = jobs.watchlist_daily(spark, root).collect()
    heat = defaultdict(lambda: [0, [], []])
    for r in watch:
        h = heat[(r["date"], r["sector"])]
        h[0] += 1
        if r["daily_return"] is not None:
            h[1].append(r["daily_return"])
        if r["mtd_return"] is not None:
            h[2].append(r["mtd_return"])
    want = [
        (d, s, n, sum(a) / len(a) if a else None, sum(b) / len(b) if b else None)
        for (d, s), (n, a, b) in heat.items()
    ]
    got = spark_rows(jobs.sector_heatmap(spark, root))
    assert not differences(got, normalised(want))


@pytest.mark.parametrize("scale", SCALES)
def test_sector_rotation(spark, scale):
    root = data_dir(scale)
    md_daily = jobs.etf_returns(spark, root).collect()
    sectors = {r["etf_symbol"]: r["sector"] for r in MarketData(spark, root).sector_etfs.collect()}
    monthly = defaultdict(list)
    for r in md_daily:
        if r["etf_daily_return"] is not None:
            monthly[(r["etf_symbol"], r["date"].replace(day=1))].append(r["etf_daily_return"])
    rows = {}
    for (etf, month), rets in monthly.items():
        if etf not in sectors:
            continue
        value = 1.0
        for x in rets:
            value *= 1.0 + x
        rows[(etf, month)] = [month, sectors[etf], etf, value - 1.0, len(rets)]
    by_month = defaultdict(list)
    for (etf, month), row in rows.items():
        by_month[month].append(row)
    for month, group in by_month.items():
        distinct = sorted({row[3] for row in group}, reverse=True)
        for row in group:
            row.append(distinct.index(row[3]) + 1)
    want = []
    for (etf, month), row in rows.items():
        earlier = [m for (e, m) in rows if e == etf and m < month]
        prev = rows[(etf, max(earlier))][5] if earlier else None
        want.append(tuple(row) + (prev - row[5] if prev is not None else None,))
    got = spark_rows(jobs.sector_rotation(spark, root))
    assert want, "the test tables should give some sector months"
    assert not differences(got, normalised(want))
