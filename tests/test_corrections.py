"""Late deliveries restated in a stored fact, compared with full rebuilds."""

from __future__ import annotations

import datetime as dt

import pytest

from quoteflow import jobs
from quoteflow.catalog import MarketData
from quoteflow.plans.publish import read_fact
from tests.compare import data_dir
from tests.test_warehouse import differs, facts, files


@pytest.fixture(scope="module")
def rebuilt(spark):
    return facts(MarketData(spark, data_dir("sf0.001")))


def same(a, b):
    return a.keys() == b.keys() and not any(differs(a[c], b[c]) for c in a)


@pytest.mark.parametrize("cutoff", [dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 20), dt.datetime(1990, 1, 1)])
def test_corrected_fact_equals_a_rebuild(spark, rebuilt, tmp_path, cutoff):
    root, store = data_dir("sf0.001"), str(tmp_path)
    early = facts(MarketData(spark, root, loaded_before=cutoff))
    want = {}
    for (symbol, day), row in rebuilt.items():
        if (symbol, day) not in early or not same(row, early[symbol, day]):
            want.setdefault((symbol, day.replace(day=1)), []).append((day, (symbol, day) in early))
    got = jobs.fact_corrections(spark, root, cutoff, store).collect()
    assert {(r.symbol, r.month): (r.rows_added, r.rows_changed, r.first_date, r.last_date) for r in got} == {
        key: (sum(not old for _, old in days), sum(old for _, old in days), min(days)[0], max(days)[0]) for key, days in want.items()
    }
    stored = {(r.symbol, r.date): r.asDict() for r in read_fact(spark, f"{store}/fact").collect()}
    assert stored.keys() == rebuilt.keys() and all(same(row, rebuilt[key]) for key, row in stored.items())

    before = files(f"{store}/fact")
    assert jobs.fact_corrections(spark, root, cutoff, store).count() == 0
    assert files(f"{store}/fact") == before


def test_only_changed_months_are_written(spark, tmp_path):
    root, store, cutoff = data_dir("sf0.001"), str(tmp_path), dt.datetime(2025, 12, 20)
    jobs.write_fact(MarketData(spark, root, loaded_before=cutoff).daily_fact, f"{store}/fact")
    before = files(f"{store}/fact")
    months = {f"month={r.month:%Y-%m}" for r in jobs.fact_corrections(spark, root, cutoff, store).collect()}
    untouched = {name: at for name, at in before.items() if name.split("/")[-2] not in months}
    assert untouched.items() <= files(f"{store}/fact").items()
    reached = spark.read.parquet(f"{store}/work/reached")
    assert 0 < reached.count() == reached.distinct().count() <= read_fact(spark, f"{store}/fact").count()


def test_faulty_bars_are_set_aside_and_the_fact_passes_over_them(spark, tmp_path):
    root, as_of = data_dir("sf0.001"), dt.date(2025, 12, 10)
    data = MarketData(spark, root)
    want, sound = set(), {}
    for r in data.stage_prices.collect():
        less = lambda a, b: a is not None and b is not None and a < b
        faults = {
            "no close": r.close is None,
            "close not positive": r.close is not None and r.close <= 0,
            "ohlc": any(less(r.high, x) for x in (r.low, r.open, r.close)) or any(less(x, r.low) for x in (r.open, r.close)),
            "future": r.date > as_of,
        }
        want |= {(r.symbol, r.date, reason) for reason, bad in faults.items() if bad}
        if not any(faults.values()):
            sound.setdefault(r.symbol, []).append((r.date, r.close))
    want |= {(r.symbol, r.date, "rsi") for r in data.pivot_technicals.collect() if r.rsi is not None and not 0 <= r.rsi <= 100}
    got = [tuple(r) for r in jobs.fact_quarantine(spark, root, as_of, str(tmp_path)).collect()]
    assert set(got) == want and len(got) == len(want) > 5
    previous = {(s, day): before for s, days in sound.items() for (day, _), before in zip(sorted(days), [None, *(c for _, c in sorted(days))])}
    fact = read_fact(spark, f"{tmp_path}/fact").collect()
    active = {r.symbol for r in data.watchlist.where("is_active").collect()}
    assert {(r.symbol, r.date): r.prev_close for r in fact} == {key: value for key, value in previous.items() if key[0] in active}
    assert all(r.rsi is None or 0 <= r.rsi <= 100 for r in fact)
