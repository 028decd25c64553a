"""Tables stored as folders, tables without rows, and keys with odd characters."""

import os

import pytest
from pyspark.sql import functions as F

from quoteflow import jobs
from quoteflow.operators import asof_join
from quoteflow.sources.archive import archive_scan, archive_write
from quoteflow.sources.raw import SCHEMAS

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
TABLES = [
    "price_rows", "indicator_rows", "overview_loads", "earnings_rows", "news_rows",
    "macro_rows", "payloads", "watchlist", "sector_etfs",
]


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("price_rows", "news_rows", "payloads"):
        spark.read.parquet(f"{SMALL}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{SMALL}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    ("stream", "batch"),
    [
        (jobs.price_stream_upsert, jobs.raw_price_upsert),
        (jobs.sentiment_stream_daily, jobs.daily_sentiment),
        (jobs.archive_stream_ingest, jobs.ingest_batch),
    ],
)
def test_streams_read_tables_stored_as_folders(spark, folders, stream, batch):
    streamed, whole = stream(spark, folders), batch(spark, SMALL)
    assert streamed.count() == whole.count() > 0
    keys = [c for c in ("symbol", "date", "endpoint", "item_key", "report_type", "record", "article_count") if c in whole.columns and c in streamed.columns]
    assert rows(streamed.select(keys)) == rows(whole.select(keys))


@pytest.mark.parametrize("job", [jobs.ingest_batch, jobs.daily_fact, jobs.archive_write, jobs.fact_incremental_merge], ids=lambda f: f.__name__)
def test_tables_without_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_archive_keeps_symbols_as_written(spark, tmp_path):
    symbols = ["^GSPC", "BRK/B", "A B", "0012345", "_none", "50%"]
    docs = spark.createDataFrame([("overview", s, s) for s in symbols], "endpoint string, symbol string, payload string")
    archive_write(docs.withColumn("dt", F.lit("2024-01-02").cast("date")), str(tmp_path))
    back = archive_scan(spark, str(tmp_path)).collect()
    assert sorted((r.symbol, r.payload) for r in back) == sorted(zip(symbols, symbols, strict=True))
    assert {r.source_key for r in back} == {f"endpoint=overview/symbol={s}/dt=2024-01-02/response.json" for s in symbols}


def test_a_key_filter_reaches_both_sides_of_an_as_of_join(spark, tmp_path):
    for side in ("left", "right"):
        spark.createDataFrame([("A", 1, 2), ("B", 1, 3)], f"k string, t int, {side} int").write.parquet(f"{tmp_path}/{side}")
    left, right = (spark.read.parquet(f"{tmp_path}/{side}") for side in ("left", "right"))
    joined = asof_join(left, right, ["k"], "t", "t", ["right"]).where("k = 'A'")
    assert joined._jdf.queryExecution().executedPlan().toString().count("EqualTo(k,A)") == 2
    assert joined.collect()[0].right == 2


def test_schemas_cover_the_streamed_tables():
    assert {"price_rows", "news_rows", "payloads"} <= set(SCHEMAS)
