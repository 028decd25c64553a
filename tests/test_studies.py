"""Load monitoring and studies against plain-Python readings of their definitions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics

import pytest
from pyspark.sql import functions as F

from quoteflow.plans import history, monitoring, studies
from quoteflow.plans.staging import stage_macro
from quoteflow.session import ensure_utc

DAY = dt.timedelta(days=1)
START = dt.date(2024, 1, 1)
PRICES = "symbol string, date date, close double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def bars(spark):
    """Closes of five symbols over 150 days, with gaps, nulls and zeros."""
    rng = random.Random(3)
    made = [
        (s, START + k * DAY, rng.choice([None, 0.0]) if rng.random() < 0.05 else round(rng.uniform(5, 9), 2))
        for s in "ABCDE"
        for k in range(150)
        if rng.random() < 0.8
    ]
    return made, ensure_utc(spark).createDataFrame(made, PRICES).cache()


def test_history_gaps(bars):
    made, table = bars
    days = sorted({d for _, d, _ in made})
    want = []
    for s in "ABCDE":
        has = [days.index(d) for x, d, _ in made if x == s]
        for a, b in zip(has, has[1:]):
            if b - a > 1:
                want.append((s, days[a + 1], days[b - 1], b - a - 1, "compact" if days[a + 1] in days[-100:] else "full"))
    assert want and rows(monitoring.history_gaps(table)) == sorted(want, key=repr)
    assert monitoring.history_gaps(table.limit(0)).count() == 0


def test_load_anomalies(spark):
    rng = random.Random(5)
    counts = {START + k * DAY: rng.choice([2, 3, 3, 4]) for k in range(90) if k % 11}
    counts[START + 80 * DAY] = 60
    loads = [(dt.datetime.combine(d, dt.time(23, 59)),) for d, n in counts.items() for _ in range(n)]
    table = ensure_utc(spark).createDataFrame(loads, "loaded_at timestamp")
    found = {r.load_date: r for r in monitoring.load_anomalies({"prices": table, "none": table.limit(0)}).collect()}
    assert set(found) == {min(counts) + k * DAY for k in range((max(counts) - min(counts)).days + 1)}
    for day, r in found.items():
        past = [counts.get(day - 7 * k * DAY, 0) for k in range(1, 9) if day - 7 * k * DAY >= min(counts)]
        assert r.row_count == counts.get(day, 0)
        assert r.expected == (pytest.approx(statistics.mean(past)) if past else None)
        assert r.spread == (pytest.approx(statistics.stdev(past)) if len(past) > 1 else None)
        far = len(past) > 2 and abs(r.row_count - r.expected) > 3 * r.spread + 1e-6
        assert r.status == ("new" if len(past) < 3 else "anomaly" if far else "normal")
    assert found[START + 80 * DAY].status == "anomaly"


def test_refetch_queue(spark):
    good, notice, bad = '{"data": []}', '{"Note": "the premium plan lifts the rate limit"}', "{"
    docs = [("real_gdp", f"S{k:02}", START + k % 3 * DAY, f"k{k}", bad) for k in range(30)]
    docs += docs[:5]
    docs += [("inflation", "A", START, "a0", bad), ("inflation", "A", START + DAY, "a1", good), ("inflation", "A", START + 2 * DAY, "a2", bad)]
    docs += [("inflation", "A", START + 3 * DAY, "a3", notice), ("inflation", "B", START, "b0", bad), ("inflation", "B", START, "b1", good)]
    table = ensure_utc(spark).createDataFrame(docs, "endpoint string, symbol string, dt date, source_key string, payload string")
    want = [("real_gdp", f"S{k:02}", START + k % 3 * DAY, 1, "hard") for k in range(30)] + [("inflation", "A", START + 2 * DAY, 2, "soft")]
    want.sort(key=lambda r: (r[2], r[0], r[1]))
    assert rows(monitoring.refetch_queue(table)) == sorted(((*r, n + 1, n // 25 + 1) for n, r in enumerate(want)), key=repr)


def test_fiscal_periods(spark, bars):
    s = ensure_utc(spark)
    watch = s.createDataFrame([("A", None, True), ("B", None, True), ("C", None, True), ("D", None, False)], "symbol string, company_name string, is_active boolean")
    loads = [(x, json.dumps({"FiscalYearEnd": m}), "k", dt.datetime(2024, 1, 1)) for x, m in (("A", "June"), ("B", " SEPTEMBER "), ("C", "None"))]
    overviews = s.createDataFrame(loads, "symbol string, record string, source_s3_key string, loaded_at timestamp")
    listed = [("A", "march ", dt.date(2024, 2, 10)), ("A", "January", dt.date(2024, 2, 10)), ("A", "None", dt.date(2024, 3, 1))]
    ends = s.createDataFrame(listed, "symbol string, fiscal_year_end string, effective_from date")
    want = []
    for symbol, day, _ in bars[0]:
        if symbol in "ABC":
            month = {"A": 3 if day >= dt.date(2024, 2, 10) else 6, "B": 9, "C": None}[symbol]
            if month is None:
                want.append((symbol, day, None, None, None))
                continue
            last = next(k for k in range(12) if (day.month + k - 1) % 12 + 1 == month)
            to_end = last % 3
            year, end = divmod(day.year * 12 + day.month + to_end, 12)
            want.append((symbol, day, (day.year * 12 + day.month + last - 1) // 12, 4 - last // 3, dt.date(year, end + 1, 1) - DAY))
    assert rows(studies.fiscal_periods(bars[1], watch, overviews, ends)) == sorted(want, key=repr)


def test_macro_lookahead(spark, bars):
    rng = random.Random(9)
    made = []
    for k in range(40):
        period = dt.date(2023, 10, 1) + rng.randrange(8) * 30 * DAY
        loaded = dt.datetime.combine(period, dt.time(12)) + rng.randrange(-5, 60) * DAY
        value = rng.choice(["1.5", "2", "."])
        made.append((rng.choice(["real_gdp", "inflation"]), str(period), json.dumps({"date": str(period), "value": value}), f"k{k}", loaded))
    macro = ensure_utc(spark).createDataFrame(made, "indicator string, date string, record string, source_s3_key string, loaded_at timestamp")

    def newest(indicator, day, seen):
        fit = [r for r in made if r[0] == indicator and r[1] <= str(day) and (not seen or r[4].date() <= day)]
        if not fit:
            return None, None
        best = max(fit, key=lambda r: (r[1], r[4], r[3]))
        value = json.loads(best[2])["value"]
        return dt.date.fromisoformat(best[1]), None if value == "." else float(value)

    want = []
    for day in {d for _, d, _ in bars[0]}:
        for indicator in ("real_gdp", "inflation"):
            used, known = newest(indicator, day, False), newest(indicator, day, True)
            if used[0]:
                want.append((day, indicator, *used, *known, used != known))
    assert {r[-1] for r in want} == {True, False}
    assert rows(studies.macro_lookahead(bars[1], stage_macro(macro), macro)) == sorted(want, key=repr)


def test_earnings_reaction(spark, bars):
    made, reports, want = bars[0], [], []
    change = lambda a, b: None if a is None or not b else a / b - 1
    for k in range(-10, 165, 3):
        for symbol, when, surprise in (("A", "post-market", "0.1"), ("B", "pre-market", "-1"), ("C", None, "0"), ("Z", None, "None")):
            day, fiscal = START + k * DAY, START + (k - 40) * DAY
            record = {"reportedDate": str(day), "surprise": surprise, "reportTime": when}
            reports.append((symbol, str(fiscal), "quarterly", json.dumps(record), "k", dt.datetime(2024, 1, 1)))
            series = [(d, c) for s, d, c in made if s == symbol]
            at = next((n for n, (d, _) in enumerate(series) if d > day or d == day and when != "post-market"), 0)
            got = (None, None, None)
            if at:
                later = series[at + 20][1] if at + 20 < len(series) else None
                got = series[at][0], change(series[at][1], series[at - 1][1]), change(later, series[at][1])
            want.append((symbol, fiscal, day, {"0.1": "beat", "-1": "miss", "0": "in line"}.get(surprise), *got))
    table = ensure_utc(spark).createDataFrame(reports, "symbol string, fiscal_date_ending string, report_type string, record string, source_s3_key string, loaded_at timestamp")
    assert rows(studies.earnings_reaction(bars[1], table)) == sorted(want, key=repr)


def test_sector_index(spark):
    s = ensure_utc(spark)
    day = lambda k: START + k * DAY
    metrics = s.createDataFrame([(x, day(k), r) for k in range(2) for x, r in (("A", 0.1), ("B", -0.2), ("C", None), ("D", 0.5))], "symbol string, date date, daily_return double")
    versions = [("A", 30.0, "TECH", 0, 1), ("A", 30.0, "ENERGY", 1, 99), ("B", 10.0, "TECH", 0, 99), ("C", 5.0, "TECH", 0, 99), ("D", 0.0, "TECH", 0, 99)]
    intervals = s.createDataFrame(
        [(x, cap, sector, dt.datetime.combine(day(a), dt.time()), dt.datetime.combine(day(b), dt.time())) for x, cap, sector, a, b in versions],
        "symbol string, market_cap double, sector string, valid_from timestamp, valid_to timestamp",
    )
    etfs = s.createDataFrame([("TECH", "T"), ("ENERGY", "E")], "sector string, etf_symbol string")
    returns = s.createDataFrame([("T", day(0), 0.01)], "etf_symbol string, date date, etf_daily_return double")
    got = rows(studies.sector_index(metrics, intervals, etfs, returns))
    assert [r[:3] for r in got] == [(day(0), "TECH", 2), (day(1), "ENERGY", 1), (day(1), "TECH", 1)]
    assert [r[3] for r in got] == pytest.approx([0.025, 0.1, -0.2])
    assert got[0][4:] == pytest.approx((0.01, 0.015)) and got[1][4:] == got[2][4:] == (None, None)


def test_return_correlations(spark):
    rng = random.Random(1)
    series = {x: {START + k * DAY: rng.gauss(0, 1) for k in range(60) if rng.random() < 0.7} for x in "ABC"}
    series |= {"F": {START + k * DAY: 0.01 for k in range(60)}, "G": {START: 1.0}, "X": {START: 1.0, START + DAY: 2.0}}
    made = [(x, d, r) for x, by_day in series.items() for d, r in by_day.items()] + [("A", START + 70 * DAY, None)]
    s = ensure_utc(spark)
    watch = s.createDataFrame([(x, x != "X") for x in series], "symbol string, is_active boolean")
    got = {(r[0], r[1]): r[2:] for r in rows(studies.return_correlations(s.createDataFrame(made, "symbol string, date date, daily_return double"), watch))}
    for a in "ABCFG":
        for b in "ABCFG":
            shared = sorted(set(series[a]) & set(series[b]))
            if a < b and len(shared) > 1:
                days, correlation = got.pop((a, b))
                flat = "F" in (a, b)
                assert days == len(shared)
                assert correlation == (None if flat else pytest.approx(statistics.correlation([series[a][d] for d in shared], [series[b][d] for d in shared])))
    assert not got


def test_snapshots_applied_to_a_stored_history(spark, tmp_path):
    """Stored runs open the versions that a plain loop over the days opens, in any grouping of runs."""
    rng = random.Random(2)
    blank = dict.fromkeys(history.TRACKED)
    loads = []
    for k in range(60):
        at = dt.datetime(2024, 1, 1) + rng.randrange(25) * dt.timedelta(hours=12)
        loads.append({"symbol": rng.choice("AB"), "company_name": f"n{k}", **blank, "sector": rng.choice(["X", None]), "beta": rng.choice([1.0, 2.0]), "loaded_at": at, "source_s3_key": f"k{k:02}"})
    kinds = {"sector": "string", "industry": "string", "loaded_at": "timestamp", "symbol": "string", "company_name": "string", "source_s3_key": "string"}
    table = ensure_utc(spark).createDataFrame([tuple(r.values()) for r in loads], ", ".join(f"{c} {kinds.get(c, 'double')}" for c in loads[0]))
    want, held = [], {}
    for day in sorted({r["loaded_at"].date() for r in loads}):
        for symbol in "AB":
            seen = [r for r in loads if r["symbol"] == symbol and r["loaded_at"].date() <= day]
            if not seen:
                continue
            now = max(seen, key=lambda r: (r["loaded_at"], r["source_s3_key"]))
            before, version = held.get(symbol, (None, 0))
            changed = None if before is None else [c for c in sorted(history.TRACKED) if now[c] != before[c]]
            if changed != []:
                held[symbol] = now, version + 1
                want.append((day, symbol, "changed" if version else "opened", changed, version + 1))
    assert len(want) > 5
    loads, day = history.daily_runs(table), F.to_date("loaded_at")
    days = sorted(r[0] for r in loads.select(day).distinct().collect())
    log = lambda: rows(history.snapshot_log(history.stored_versions(spark, path)))
    for cuts in ([days[-1]], [days[2], days[5], days[6], days[-1]]):
        path, since = str(tmp_path / str(len(cuts))), dt.date(2000, 1, 1)
        for until in cuts:
            new = loads.where((day > F.lit(since)) & (day <= F.lit(until)))
            history.apply_snapshot(spark, path, str(until), new)
            since = until
        assert log() == sorted(want, key=repr)
        history.apply_snapshot(spark, path, str(since), new)  # again
        history.apply_snapshot(spark, path, f"{since}-late", loads)  # loads that were applied before
        assert log() == sorted(want, key=repr)
    versions = history.stored_versions(spark, path)
    ends = versions.where("valid_to is not null").select("symbol", F.col("valid_to").alias("valid_from"))
    assert ends.exceptAll(versions.select("symbol", "valid_from")).count() == 0
    assert versions.where("valid_to is null").count() == len(held)
    every_load = history.snapshot_runs(table)
    history.apply_snapshot(spark, f"{path}-all", "1", every_load.where(day <= F.lit(days[4])))
    history.apply_snapshot(spark, f"{path}-all", "2", every_load.where(day > F.lit(days[4])))
    stored = history.stored_versions(spark, f"{path}-all").select(*history.HISTORY_COLUMNS)
    assert rows(stored) == rows(history.fundamentals_snapshot(table))


def test_drawdown_episodes(spark, bars):
    made, table = bars
    watchlist = spark.createDataFrame([(s, s != "E") for s in "ABCDEF"], "symbol string, is_active boolean")
    want = []
    for s in "ABCD":
        peak, run = None, []
        for _, day, close in sorted(r for r in made if r[0] == s and r[2]):
            if peak and close < peak[1]:
                run.append((close, day))
                continue
            if run:
                want.append((s, *peak, min(run)[1], min(run)[0] / peak[1] - 1, len(run), day))
            peak, run = (day, close), []
        if run:
            want.append((s, *peak, min(run)[1], min(run)[0] / peak[1] - 1, len(run), None))
    got = sorted(tuple(r) for r in studies.drawdown_episodes(table, watchlist).collect())
    assert len(got) == len(want) > 10
    for a, b in zip(got, sorted(want), strict=True):
        assert (*a[:4], *a[5:]) == (*b[:4], *b[5:]) and a[4] == pytest.approx(b[4]) and a[4] < 0
