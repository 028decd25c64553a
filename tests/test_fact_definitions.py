"""The fact, the marts and what reads them, against plain Python over the models they combine."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import stdev

import pytest

from quoteflow import jobs
from quoteflow.plans.contracts import FACT
from quoteflow.plans.reports import DEFAULT_SYMBOL
from tests.compare import data_dir, differences, normalised, spark_rows


def change(new, old):
    return new / old - 1 if new is not None and old else None


def by_symbol(rows, key="symbol"):
    """Rows of each symbol in date order."""
    out = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["date"]):
        out[row[key]].append(row)
    return out


class Expected:
    """Every model as dictionaries, worked out once for a folder of tables."""

    def __init__(self, spark, root):
        read = lambda job: [r.asDict() for r in job(spark, root).collect()]
        looked_up = lambda job: {(r["symbol"], r["date"]): r for r in read(job)}
        etf_of = {r["sector"]: r["etf_symbol"] for r in spark.read.parquet(f"{root}/sector_etfs.parquet").collect()}
        active = {r["symbol"] for r in spark.read.parquet(f"{root}/watchlist.parquet").where("is_active").collect()}
        security = {r["symbol"]: r for r in read(jobs.dim_security)}
        sector_of = {r["symbol"]: r["sector"] for r in read(jobs.latest_overview)}
        prices = read(jobs.stage_prices)

        self.etf_returns = []
        for symbol, bars in by_symbol(p for p in prices if p["symbol"] in etf_of.values()).items():
            closes = [None, *(bar["close"] for bar in bars)]
            self.etf_returns += [(symbol, bar["date"], change(bar["close"], before)) for bar, before in zip(bars, closes, strict=False)]
        returns = {(symbol, date): value for symbol, date, value in self.etf_returns}
        self.sectors = []
        for p in prices:
            if p["symbol"] in active:
                sector = sector_of.get(p["symbol"])
                etf = etf_of.get(sector)
                self.sectors.append((p["symbol"], p["date"], sector, etf, returns.get((etf, p["date"]))))

        sides = [looked_up(j) for j in (jobs.pivot_technicals, jobs.daily_sentiment, jobs.fundamentals_as_of, jobs.earnings_as_of)]
        sides.append({(s, d): {"sector": sector, "sector_return": value} for s, d, sector, _, value in self.sectors})
        macro = {r["date"]: r for r in read(jobs.macro_daily)}
        self.fact = []
        for row in read(jobs.price_metrics):
            if row["symbol"] in active:
                key = row["symbol"], row["date"]
                every = {"article_count": 0}
                for side in (*(s.get(key, {}) for s in sides), macro.get(row["date"], {}), row):
                    every |= side
                self.fact.append({name: every.get(name) for name in FACT.names})

        self.risk, self.watch = [], []
        for symbol, rows in by_symbol(self.fact).items():
            known = security.get(symbol, {})
            highest, lowest, first = None, None, {}
            for k, r in enumerate(rows):
                close, day = r["close"], r["date"]
                highest = max((c for c in (highest, close) if c is not None), default=None)
                drawdown = change(close, highest)
                lowest = min((d for d in (lowest, drawdown) if d is not None), default=None)
                recent = [x["daily_return"] for x in rows[max(0, k - 59) : k + 1] if x["daily_return"] is not None]
                self.risk.append(
                    r | {"company_name": known.get("company_name"), "sector": known.get("sector"), "current_drawdown": drawdown, "max_drawdown_to_date": lowest}
                    | {"volatility_60d": stdev(recent) if len(recent) > 1 else None, "distance_from_52w_high": change(close, r["high_52w"])}
                )
                periods = {"wtd_return": day - dt.timedelta(day.weekday()), "mtd_return": (day.year, day.month), "ytd_return": day.year}
                since = {name: change(close, first.setdefault((name, start), close)) for name, start in periods.items()}
                self.watch.append(r | since | {"company_name": known.get("company_name")})


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def expected(spark, root):
    return Expected(spark, root)


def newest(rows):
    return [max(of, key=lambda r: r["date"]) for of in by_symbol(rows).values()]


def same(spark, root, job, rows):
    df = job(spark, root)
    want = [r if isinstance(r, tuple) else tuple(r[c] for c in df.columns) for r in rows]
    diffs = differences(spark_rows(df), normalised(want))
    assert want or job in (jobs.check_no_fabricated_sentiment,)
    assert not diffs, "\n".join(diffs)


def test_sector_returns(spark, root, expected):
    same(spark, root, jobs.etf_returns, expected.etf_returns)
    same(spark, root, jobs.sector_performance, expected.sectors)


def test_fact_and_its_readers(spark, root, expected):
    same(spark, root, jobs.daily_fact, expected.fact)
    same(spark, root, jobs.security_history, [r for r in expected.fact if r["symbol"] == DEFAULT_SYMBOL])
    same(spark, root, jobs.check_no_future_dates, [r for r in expected.fact if r["date"] > dt.date(2025, 12, 15)])
    made_up = [r for r in expected.fact if not r["article_count"] and r["avg_ticker_sentiment"] is not None]
    same(spark, root, jobs.check_no_fabricated_sentiment, made_up)


def test_risk_mart(spark, root, expected):
    same(spark, root, jobs.risk_monitor, expected.risk)
    same(spark, root, jobs.latest_risk, newest(expected.risk))


def test_watchlist_mart(spark, root, expected):
    same(spark, root, jobs.watchlist_daily, expected.watch)
    same(spark, root, jobs.latest_performance, newest(expected.watch))
    last = max(r["date"] for r in expected.watch)
    same(spark, root, jobs.top_movers, [r for r in expected.watch if r["date"] == last])
    order = [r["daily_return"] for r in jobs.top_movers(spark, root).collect()]
    assert order == sorted(order, key=lambda x: (x is not None, -(x or 0)))
