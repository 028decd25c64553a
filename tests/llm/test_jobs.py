import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quoteflow.llm import jobs

JOBS = [
    jobs.personal_data, jobs.token_files, jobs.backoff_scores, jobs.benchmark_leaks, jobs.similar_texts,
    jobs.source_mix, jobs.repetition, jobs.repeated_lines, jobs.languages,
]


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_a_row_for_every_document(spark, root, job):
    got = job(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert got.where("doc_id is null").count() == 0
    if job is jobs.benchmark_leaks:
        assert 0 < got.select("doc_id").distinct().count() < docs.count() / 2
    else:
        assert sorted(r.doc_id for r in got.collect()) == sorted(r.doc_id for r in docs.collect())


def test_a_verdict_for_every_url(spark, root):
    got = jobs.url_filter(spark, root)
    pages = spark.read.parquet(f"{root}/pages.parquet")
    assert got.count() == pages.count() == got.where(F.col("verdict").isin("allow", "block")).count()


def test_every_stage_of_the_pipeline(spark, root, tmp_path):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        held.append(stage(spark, held[-1], root))
        held[-1].write.parquet(f"{tmp_path}/{len(held)}")
        held[-1] = spark.read.parquet(f"{tmp_path}/{len(held)}")
        assert held[-1].dtypes == docs.dtypes
        assert held[-1].count() > 0
    counts = [d.select("doc_id").distinct().count() for d in held]
    assert counts == sorted(counts, reverse=True)
    assert held[3].count() == counts[3]  # nothing is repeated before the mix
    tokens = corpus_pipeline.run(spark, root)
    assert tokens.count() == held[-1].count()


def test_stages_on_odd_tables(spark, documents):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    odd = documents([(1, None), (2, ""), (2, ""), (None, "some words of a text"), (3, "x" * 100_000, "en", "s")])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, root).count() >= 0
        assert stage(spark, odd.limit(0), root).count() == 0
        clashing = odd.select("*", *[F.lit("?").alias(c) for c in ("component", "size", "copies", "accepted", "_text")])
        assert stage(spark, clashing, root).count() >= 0


def test_the_mix_keeps_columns_named_like_its_own(spark, documents):
    docs = documents([(k, "some words of a text", "en", "s") for k in range(6)])
    clashing = docs.select("*", *[F.lit("own").alias(c) for c in ("_doc", "_copies", "_copy", "copies", "row", "col")])
    got = corpus_pipeline.mix(spark, clashing, "")
    assert got.columns == clashing.columns
    assert got.count() == got.where("_doc = 'own' and _copies = 'own' and _copy = 'own' and copies = 'own' and row = 'own' and col = 'own'").count() > 0
