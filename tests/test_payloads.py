"""Document validation, throttle flags and failure classes against a plain
Python reading of each document with the standard JSON parser."""

from __future__ import annotations

import json

import pytest

from quoteflow import jobs
from quoteflow.catalog import MarketData
from tests.compare import data_dir, differences, normalised, spark_rows

SCALES = ["sf0.01", "odd"]
ERROR_KEYS = ["Error Message", "Information", "Note"]
TECHNICAL = {"rsi", "macd", "adx", "bbands"}
MACRO = {"real_gdp", "inflation", "unemployment"}
THROTTLE_PHRASES = ["maximum number", "api call frequency", "call volume", "higher api call"]
SOFT_PHRASES = [
    "rate limit", "per day", "per minute", "premium endpoint", "premium feature",
    "higher api call", "api call frequency", "25 requests",
]


def _reject_constant(name):
    raise ValueError(name)


def _parse(text):
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _objects(value):
    return isinstance(value, list) and all(isinstance(x, dict) for x in value)


def _shape_ok(endpoint, doc):
    if endpoint == "daily_prices":
        series = doc.get("Time Series (Daily)")
        return (
            isinstance(doc.get("Meta Data"), dict)
            and isinstance(series, dict)
            and all(isinstance(v, dict) for v in series.values())
        )
    if endpoint in TECHNICAL:
        block = doc.get("Technical Analysis: " + endpoint.upper())
        return isinstance(block, dict) and len(block) > 0
    if endpoint == "overview":
        return isinstance(doc.get("Symbol"), str) and isinstance(doc.get("MarketCapitalization"), str)
    if endpoint == "earnings":
        return (
            isinstance(doc.get("symbol"), str)
            and _objects(doc.get("annualEarnings"))
            and _objects(doc.get("quarterlyEarnings"))
        )
    if endpoint == "news_sentiment":
        return isinstance(doc.get("items"), str) and _objects(doc.get("feed"))
    if endpoint in MACRO:
        data = doc.get("data")
        return isinstance(data, list) and all(
            isinstance(x, dict) and isinstance(x.get("date"), str) and isinstance(x.get("value"), str)
            for x in data
        )
    return False


def _reason(endpoint, text):
    doc = _parse(text)
    if doc is None:
        return "malformed"
    for key in ERROR_KEYS:
        if key in doc:
            return key
    return None if _shape_ok(endpoint, doc) else "schema"


def _throttled(text):
    doc = _parse(text)
    if doc is None:
        return False
    parts = [doc[k] for k in ("Note", "Information") if isinstance(doc.get(k), str)]
    joined = " ".join(parts).lower()
    return any(p in joined for p in THROTTLE_PHRASES)


def _documents(spark, root):
    """One row per (source_key, payload): among copies that disagree, the
    greatest by run date, then endpoint, then symbol."""
    rows = MarketData(spark, root).payloads.select("source_key", "endpoint", "symbol", "dt", "payload")
    out = {}
    for r in rows.collect():
        key = (r["source_key"], r["payload"])
        if key not in out or (r["dt"], r["endpoint"], r["symbol"]) > (
            out[key]["dt"], out[key]["endpoint"], out[key]["symbol"]
        ):
            out[key] = r
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_payload_validation(spark, scale):
    root = data_dir(scale)
    want = []
    for r in _documents(spark, root).values():
        reason = _reason(r["endpoint"], r["payload"])
        want.append((r["source_key"], r["endpoint"], r["symbol"], r["dt"], r["payload"], reason is None, reason))
    got = spark_rows(jobs.payload_validation(spark, root))
    assert not differences(got, normalised(want))


@pytest.mark.parametrize("scale", SCALES)
def test_throttle_notice_flag(spark, scale):
    root = data_dir(scale)
    want = [(k[0], k[1], _throttled(k[1])) for k in _documents(spark, root)]
    got = spark_rows(jobs.throttle_notice_flag(spark, root))
    assert not differences(got, normalised(want))


@pytest.mark.parametrize("scale", SCALES)
def test_failure_classify(spark, scale):
    root = data_dir(scale)
    want = []
    for r in _documents(spark, root).values():
        reason = _reason(r["endpoint"], r["payload"])
        if reason is None:
            continue
        message = reason
        if reason in ERROR_KEYS:
            value = _parse(r["payload"]).get(reason)
            message = value if isinstance(value, str) else None
        lowered = (message or "").lower()
        soft = any(p in lowered for p in SOFT_PHRASES) or _throttled(r["payload"])
        want.append((r["source_key"], r["payload"], r["endpoint"], reason, message, "soft" if soft else "hard"))
    got = spark_rows(jobs.failure_classify(spark, root))
    assert not differences(got, normalised(want))


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_summary_counts(spark, scale):
    root = data_dir(scale)
    docs = _documents(spark, root)
    per_dt = {}
    for r in docs.values():
        per_dt.setdefault(r["dt"], []).append(r)
    got = {r["dt"]: r for r in jobs.ingest_summary(spark, root).collect()}
    assert set(got) == set(per_dt)
    classified = {(r["source_key"], r["payload"]): r["severity"] for r in jobs.failure_classify(spark, root).collect()}
    winners = jobs.ingest_batch(spark, root).groupBy("dt").count().collect()
    won = {r["dt"]: r["count"] for r in winners}
    for day, rows in per_dt.items():
        summary = got[day]
        assert summary["documents"] == len(rows)
        rejected = [classified[(r["source_key"], r["payload"])] for r in rows if (r["source_key"], r["payload"]) in classified]
        assert summary["soft_skips"] == rejected.count("soft")
        # Quarantined (incomplete) documents count as hard on top of the rejected ones.
        assert summary["hard_failures"] >= rejected.count("hard")
        # Every raw row that the batch ingest keeps came from a document of its run date.
        assert summary["rows_loaded"] >= won.get(day, 0)
