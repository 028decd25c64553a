"""Scheduled loads on tables that persist between runs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quoteflow import jobs
from quoteflow.catalog import MarketData
from quoteflow.plans.contracts import FACT
from quoteflow.plans.refresh import STEPS
from quoteflow.plans.warehouse import Warehouse, fact_differences
from quoteflow.sources.raw import RAW_KEYS, SCHEMAS
from tests.compare import data_dir

RUNS = (dt.datetime(2025, 12, 1, 6), dt.datetime(2025, 12, 15, 6))


def files(path):
    """Data files under a folder with their time of writing."""
    return {
        os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
        for at, _, names in os.walk(path) for name in names if name.endswith(".parquet")
    }


def facts(data):
    return {(r.symbol, r.date): r.asDict() for r in data.daily_fact.collect()}


def differs(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) > 1e-9 * max(1, abs(a), abs(b))
    return a != b


def test_parity_with_a_full_rebuild(spark):
    """The stored fact follows the high-water rule, worked out here run by run."""
    root = data_dir("sf0.001")
    stored = {}
    for run in (RUNS[1], dt.datetime(2100, 1, 1)):
        seen = facts(MarketData(spark, root, loaded_before=run))
        mark = max((day for _, day in stored), default=dt.date.min)
        stored |= {key: row for key, row in seen.items() if key[1] >= mark}
    want = set()
    for key, row in seen.items():  # the last run saw everything
        if key not in stored:
            want.add((*key, "missing", None))
        elif changed := tuple(sorted(c for c in row if differs(row[c], stored[key][c]))):
            want.add((*key, "changed", changed))
    got = jobs.refresh_parity(spark, root, RUNS[1:]).collect()
    assert {(r.symbol, r.date, r.kind, r.changed_columns and tuple(r.changed_columns)) for r in got} == want
    assert len(got) == len(want) > 10


def test_runs_take_in_what_is_new_and_rewrite_only_touched_months(spark, tmp_path):
    source, store = MarketData(spark, data_dir("sf0.001")), Warehouse(spark, str(tmp_path / "store"))
    assert store.last_run() is None and store.load(source, RUNS[0])
    first, mark = files(store.path), store.fact().agg(F.max("date")).first()[0]
    assert store.load(source, RUNS[1])
    second = files(store.path)
    kept = lambda part: {k: v for k, v in first.items() if part(k)}
    older = kept(lambda name: "/raw/" in name or "/history/" in name or "month=" in name and "/work/" not in name and name.split("month=")[1][:7] < f"{mark:%Y-%m}")
    assert any("month=" in name for name in older) and older.items() <= second.items()
    assert store.raw("price_rows").count() == source.price_rows.where(F.col("loaded_at") < F.lit(RUNS[1])).select("symbol", "date").distinct().count()
    assert not store.load(source, RUNS[1]) and not store.load(source, RUNS[0])
    assert files(store.path) == second and store.last_run() == RUNS[1]


def test_a_run_moves_the_text_of_new_articles_alone(spark, tmp_path):
    store, hour = Warehouse(spark, str(tmp_path)), dt.timedelta(hours=1)
    made_up = [("u", "0.1", RUNS[0] - hour), ("v", "0.3", RUNS[0] - hour), ("u", "0.2", RUNS[0] + hour)]
    rows = [("AAAAA", url, json.dumps({"overall_sentiment_score": score}), "n", at) for url, score, at in made_up]
    tables = {name: spark.createDataFrame(rows if name == "news_rows" else [], SCHEMAS[name]) for name in RAW_KEYS}
    for run in RUNS[:2]:
        taken = store.take_in(tables, run)
        store.update_articles(run)
        store.log_run(run, taken)
    assert {r.url: r.overall_sentiment_score for r in store.articles().collect()} == {"u": 0.2, "v": 0.3}
    lists = MarketData(spark, str(tmp_path), tables={name: tables["news_rows"] for name in ("watchlist", "sector_etfs")})
    store.update_history(RUNS[1])
    assert "record" not in store.data(lists).daily_sentiment._jdf.queryExecution().optimizedPlan().toString()


def test_differences_between_facts(spark):
    rows = [("A", dt.date(2025, 1, k), 1.0 * k) for k in (1, 2, 3, 4)]

    def fact(values):
        table = spark.createDataFrame(values, "symbol string, date date, close double")
        return table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT])

    stored = fact([rows[0], (*rows[1][:2], 2.0 + 1e-12), (*rows[2][:2], None)])
    got = {(r.date.day, r.kind, tuple(r.changed_columns or ())) for r in fact_differences(stored, fact(rows)).collect()}
    assert got == {(3, "changed", ("close",)), (4, "missing", ())}


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    """Made-up tables without a fault: one stock, its sector's fund, 30 trading days."""
    root = str(tmp_path_factory.mktemp("clean"))
    days = [d for k in range(42) if (d := dt.date(2025, 9, 1) + dt.timedelta(k)).weekday() < 5]
    bar = lambda k: json.dumps({"1. open": f"{10 + k}", "2. high": f"{12 + k}", "3. low": f"{9 + k}", "4. close": f"{11 + k}", "5. volume": "100"})
    at = lambda day: dt.datetime(day.year, day.month, day.day, 22)
    overview = {"Symbol": "AAAAA", "Name": "Made Up Inc", "Sector": "ENERGY", "Industry": "OIL", "MarketCapitalization": "1000", "DividendYield": "0.01"}
    tables = {
        "price_rows": [(s, str(d), bar(k), f"p{s}{d}", at(d)) for s in ("AAAAA", "XXLE") for k, d in enumerate(days)],
        "overview_loads": [("AAAAA", json.dumps(overview), "o1", at(days[0]))],
        "watchlist": [("AAAAA", "Made Up Inc", True)],
        "sector_etfs": [("ENERGY", "XXLE")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root, at(days[-1])


def test_refresh_publishes_marts_unless_a_check_fails(spark, clean, tmp_path):
    root, last = clean
    store, broken = str(tmp_path / "store"), str(tmp_path / "tables")
    steps = lambda tables, run: {r.step: r for r in jobs.daily_refresh(spark, tables, run, store).collect()}
    first = steps(root, last + dt.timedelta(hours=40))
    assert tuple(first) == STEPS and first["quality_gate"].status == "pass", first
    assert first["freshness"].status == "warn" and first["ingest"].rows == 61
    assert first["risk_monitor"].rows == first["watchlist_daily"].rows == 30
    before = files(store)
    assert {r.status for r in steps(root, last).values()} == {"skipped"} and files(store) == before

    bad = ("AAAAA", "2025-10-13", json.dumps({"4. close": "-5"}), "bad", last + dt.timedelta(days=3))
    for name in ("price_rows", "overview_loads", "watchlist", "sector_etfs"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        (table.union(spark.createDataFrame([bad], SCHEMAS[name])) if name == "price_rows" else table).write.parquet(f"{broken}/{name}.parquet")
    report = steps(broken, last + dt.timedelta(days=7))
    assert report["ingest"].rows == 1 and report["fact"].rows == 31
    assert report["freshness"].status == "error" and report["quality_gate"].status == "fail"
    assert report["risk_monitor"].status == report["watchlist_daily"].status == "blocked"
    marts = {k: v for k, v in before.items() if "/risk_monitor/" in k or "/watchlist_daily/" in k}
    assert marts and marts.items() <= files(store).items()


def test_refresh_without_any_delivery(spark, tmp_path):
    report = {r.step: r for r in jobs.daily_refresh(spark, str(tmp_path / "none")).collect()}
    assert report["freshness"].status == "error" and report["fact"].rows == 0
