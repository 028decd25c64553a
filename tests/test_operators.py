"""Keyed operators against brute-force evaluations on small built inputs.

The rows are made up for the tests: a few keys, repeated times, NULL values
and ties, so every branch of the tie-break rules is exercised.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quoteflow.operators import latest_per_key
from quoteflow.operators.asof import asof_join
from quoteflow.operators.dedupe import top_n_per_key
from quoteflow.operators.upsert import merge_latest, replace_keys

DAY = dt.date(2025, 1, 1)


def _day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def _events(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        value = rnd.choice([None, 1.0, 2.5, -3.0, float(i)])
        rows.append((rnd.choice(["A", "B", "C"]), _day(rnd.randrange(0, 30)), rnd.randrange(0, 3), value))
    return rows


def test_asof_join_matches_brute_force(spark):
    left_rows = [(s, _day(d)) for s in ["A", "B", "C", "D"] for d in range(0, 32, 3)]
    right_rows = _events(7, 60)
    left = spark.createDataFrame(left_rows, "sym string, day date")
    right = spark.createDataFrame(right_rows, "sym string, at date, version int, value double")
    for inclusive in (True, False):
        got = asof_join(left, right, ["sym"], "day", "at", ["at", "value"], ["version", "value"], inclusive)
        got_rows = [(r["sym"], r["day"], r["at"], r["value"]) for r in got.collect()]
        want = []
        for sym, day in left_rows:
            cands = [
                r for r in right_rows
                if r[0] == sym and (r[1] <= day if inclusive else r[1] < day)
            ]
            if not cands:
                want.append((sym, day, None, None))
                continue
            # Latest time wins; among equal times the greatest (version, value),
            # with NULL values ordered first.
            best = max(cands, key=lambda r: (r[1], r[2], r[3] is not None, r[3] if r[3] is not None else 0))
            want.append((sym, day, best[1], best[3]))
        assert sorted(got_rows, key=str) == sorted(want, key=str)


def test_asof_join_keeps_every_left_row_once(spark):
    left = spark.createDataFrame([("A", _day(1)), ("A", _day(1)), ("Z", _day(5))], "sym string, day date")
    right = spark.createDataFrame([("A", _day(0), 1.0)], "sym string, at date, value double")
    out = asof_join(left, right, ["sym"], "day", "at", ["value"]).collect()
    assert sorted((r["sym"], r["value"]) for r in out) == [("A", 1.0), ("A", 1.0), ("Z", None)]


def test_latest_per_key_is_deterministic(spark):
    rows = [
        ("A", 1, "x", "k1"),
        ("A", 2, "y", "k1"),
        ("A", 2, "z", "k0"),
        ("B", None, "w", "k2"),
        ("B", 1, None, "k2"),
        ("C", 5, "c", "k3"),
        ("C", 5, "c", "k3"),
    ]
    df = spark.createDataFrame(rows, "key string, loaded int, record string, src string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["key"], ["loaded", "src", "record"]).collect())
    assert got == [("A", 2, "y", "k1"), ("B", 1, None, "k2"), ("C", 5, "c", "k3")]
    # The same rows in another partitioning give the same winners.
    again = latest_per_key(df.repartition(5), ["key"], ["loaded", "src", "record"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_merge_latest_is_idempotent_and_split_invariant(spark):
    rows = [(k, v, f"r{v}") for k in "ABCD" for v in range(6)]
    random.Random(3).shuffle(rows)
    schema = "key string, version int, record string"
    empty = spark.createDataFrame([], schema)
    whole = merge_latest(empty, spark.createDataFrame(rows, schema), ["key"], ["version"])
    first = merge_latest(empty, spark.createDataFrame(rows[:10], schema), ["key"], ["version"])
    split = merge_latest(first, spark.createDataFrame(rows[10:], schema), ["key"], ["version"])
    twice = merge_latest(whole, spark.createDataFrame(rows, schema), ["key"], ["version"])
    want = sorted((k, 5, "r5") for k in "ABCD")
    for df in (whole, split, twice):
        assert sorted(tuple(r) for r in df.collect()) == want


def test_replace_keys_inserts_replaces_and_keeps(spark):
    schema = "key string, record string, loaded int"
    existing = spark.createDataFrame([("A", "old", 1), ("B", "same", 1)], schema)
    batch = spark.createDataFrame([("B", "same", 2), ("C", "new", 2)], schema)
    got = sorted(tuple(r) for r in replace_keys(existing, batch, ["key"]).collect())
    assert got == [("A", "old", 1), ("B", "same", 2), ("C", "new", 2)]


def test_top_n_per_key(spark):
    rows = [(k, i) for k in "AB" for i in range(10)] + [("C", 1)]
    df = spark.createDataFrame(rows, "key string, v int")
    got = top_n_per_key(df, ["key"], [F.col("v").desc()], 3).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        [("A", 9), ("A", 8), ("A", 7), ("B", 9), ("B", 8), ("B", 7), ("C", 1)]
    )
