import random

import pytest
from pyspark.sql import functions as F

from quoteflow.llm.fingerprints import LEAST, THRESHOLD, containment, fingerprint, fingerprint_documents, merge, to_text


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def prose(rng, size):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(size))


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(11)
    made = []
    for size in (1, 4, 5, 30, 68, 69, 500, 5000):
        text = prose(rng, size)
        made += [(text, text), (text, prose(rng, size)), (text, " ".join(text.split()[: size // 2 + 1])), (text, f"{prose(rng, 9 * size)} {text}")]
    return made


def compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    kept = rows.withColumns({"fa": fingerprint(F.col("a")), "fb": fingerprint(F.col("b"))})
    return kept.select("*", containment(F.col("fa"), F.col("fb")).alias("near"), merge(F.col("fa"), F.col("fb")).alias("both"), fingerprint(F.lit("")).alias("none")).collect()


def test_containment_is_near_that_of_all_shingles(spark, pairs):
    for row in compared(spark, pairs):
        a, b = shingles(row.a), shingles(row.b)
        true = len(a & b) / min(len(a), len(b))
        exact = max(len(a), len(b)) < LEAST
        assert row.near == pytest.approx(true, abs=1e-9 if exact else 0.2), (len(a), len(b))


def test_what_is_kept(spark, pairs):
    for row in compared(spark, pairs):
        assert row.fa == sorted(set(row.fa))
        size = len(shingles(row.a))
        assert len(row.fa) == size if size <= LEAST else len(row.fa) >= LEAST
        assert len(row.fa) <= LEAST or max(row.fa) < THRESHOLD


def test_merged_fingerprints_equal_that_of_all_shingles_together(spark):
    rng = random.Random(2)
    a, b = [[prose(rng, 5) for _ in range(n)] for n in (40, 700)]
    hashes = lambda texts: [fingerprint(F.lit(t)) for t in texts]
    (row,) = spark.range(1).select(F.array(*hashes(a)).alias("a"), F.array(*hashes(b)).alias("b")).collect()
    a, b = [sorted({h for kept in part for h in kept}) for part in (row.a, row.b)]
    keep = lambda every: max([h for h in every if h < THRESHOLD], every[:LEAST], key=len)
    made = spark.createDataFrame([(keep(a), keep(b))], "a array<long>, b array<long>").select(merge(F.col("a"), F.col("b"))).first()[0]
    assert made == keep(sorted({*a, *b}))


def test_odd_documents(documents):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "Two\nwords"), (4, "two  words "), (5, "w " * 100_000), (None, "x")]
    docs = documents(rows).withColumn("fingerprint", F.lit("taken"))
    got = fingerprint_documents(docs).withColumn("shown", to_text(F.col("fingerprint"))).collect()
    assert len(got) == 7
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].fingerprint == by_id[2].fingerprint == by_id[3].fingerprint == [] and by_id[1].shown == ""
    assert len({r.shown for r in got if r.doc_id == 4}) == 1 and len(by_id[4].shown) == 16
    assert len(by_id[5].fingerprint) == len(by_id[None].fingerprint) == 1
    assert fingerprint_documents(documents([])).count() == 0


def test_empty_fingerprints(spark):
    near = lambda a, b: containment(fingerprint(F.lit(a)), fingerprint(F.lit(b)))
    assert tuple(spark.range(1).select(near("", " "), near("", "a b"), near("a b", "A  b")).first()) == (1.0, 0.0, 1.0)
