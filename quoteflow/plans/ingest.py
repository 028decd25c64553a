"""Ingest runs: landed documents to keyed raw tables, with a quarantine.

One plan validates, decomposes and deduplicates every document; a bad
document is quarantined and never stops the others.  Raw rows are written one
folder per endpoint (``endpoint=<e>``) and merged with what an earlier run
wrote there, so rerunning the same documents changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions import normalize_symbols
from quoteflow.operators.upsert import merge_latest
from quoteflow.plans.payloads import (
    ECONOMIC_ENDPOINTS,
    EARNINGS_ENDPOINT,
    ITEM_COLUMNS,
    ITEM_KEY,
    NEWS_ENDPOINT,
    NO_SYMBOL,
    OVERVIEW_ENDPOINT,
    PRICE_ENDPOINT,
    TECHNICAL_ENDPOINTS,
    Ingested,
    distinct_documents,
    load_counts,
)
from quoteflow.session import exists
from quoteflow.sources.tables import overwrite_partitions

#: What each name in a list of endpoints asks for.
REQUESTS = {
    "prices": [PRICE_ENDPOINT],
    "technicals": TECHNICAL_ENDPOINTS,
    **{name: [name] for name in TECHNICAL_ENDPOINTS},
    "overview": [OVERVIEW_ENDPOINT],
    "earnings": [EARNINGS_ENDPOINT],
    "news": [NEWS_ENDPOINT],
    "economic": ECONOMIC_ENDPOINTS,
}

# Cross-run ordering of raw items: run date, lineage key, then record text.
ITEM_ORDER = ["dt", "source_key", "record"]


def _replace_via_staging(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` to ``path`` even when it was computed from ``path``.

    The result is staged in a sibling folder first, since a table cannot be
    overwritten while it is being read.
    """
    staging = f"{path}.staging-{uuid.uuid4().hex[:8]}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    spark.read.schema(df.schema).parquet(staging).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def run_ingest(
    spark: SparkSession, landed: DataFrame, raw_root: str, quarantine_path: str
) -> DataFrame:
    """Ingest documents into ``raw_root``; return the raw rows after the run."""
    run = Ingested(landed)
    items = run.raw
    if exists(spark, raw_root):
        before = spark.read.schema(run.raw.schema).parquet(raw_root).select(*ITEM_COLUMNS)
        items = merge_latest(before, items, ITEM_KEY, ITEM_ORDER)
    _replace_via_staging(spark, items, raw_root, ["endpoint"])
    run.quarantine.write.mode("overwrite").partitionBy("dt").parquet(quarantine_path)
    return spark.read.schema(items.schema).parquet(raw_root).select(*ITEM_COLUMNS)


def raw_tables(items: DataFrame) -> dict[str, DataFrame]:
    """Map keyed items onto the raw table layouts, loaded on their document's run date."""
    ts = F.col("dt").cast("timestamp")
    env = [F.col("record"), F.col("source_key").alias("source_s3_key"), ts.alias("loaded_at")]
    e = F.col("endpoint")
    key = F.col("item_key")
    return {
        "price_rows": items.where(e == PRICE_ENDPOINT).select("symbol", key.alias("date"), *env),
        "indicator_rows": items.where(e.isin(*TECHNICAL_ENDPOINTS)).select(
            "endpoint", "symbol", key.alias("date"), *env
        ),
        "overview_loads": items.where(e == OVERVIEW_ENDPOINT).select("symbol", *env),
        "earnings_rows": items.where(e == EARNINGS_ENDPOINT).select(
            "symbol", key.alias("fiscal_date_ending"), "report_type", *env
        ),
        "news_rows": items.where(e == NEWS_ENDPOINT).select("symbol", key.alias("url"), *env),
        "macro_rows": items.where(e.isin(*ECONOMIC_ENDPOINTS)).select(
            F.col("endpoint").alias("indicator"), key.alias("date"), *env
        ),
    }



def requested(spark: SparkSession, symbols: str, endpoints: str) -> DataFrame:
    """The requests that two comma lists stand for: one row per ``endpoint`` and ``symbol``.

    Entries are trimmed, blank ones dropped, and repeats count once.  Symbols
    are upper-cased; unknown endpoints are ignored.  An economic series is
    asked for once, whatever the symbols.
    """
    names = sorted({e for entry in endpoints.split(",") for e in REQUESTS.get(entry.strip(), [])})
    wanted = normalize_symbols(spark.range(1).select(F.lit(symbols).alias("symbols"))).distinct()
    each = lambda kept: F.explode(F.array(*map(F.lit, kept)).cast("array<string>")).alias("endpoint")
    by_symbol = wanted.select(each([e for e in names if e not in ECONOMIC_ENDPOINTS]), "symbol")
    series = spark.range(1).select(each([e for e in names if e in ECONOMIC_ENDPOINTS]), F.lit(NO_SYMBOL).alias("symbol"))
    return by_symbol.union(series)


def ingest_selected(spark: SparkSession, landed: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Ingest only the documents of ``requests``; returns what each request brought.

    The raw rows under ``{path}/raw`` lie in one folder per endpoint and symbol.
    Only folders that a request brought rows for are read and replaced.
    Rejected documents are added to ``{path}/quarantine``, a folder per run.
    """
    parts, name = ["endpoint", "symbol"], uuid.uuid4().hex[:12]
    raw, staging = f"{path}/raw", f"{path}/staging/{name}/raw"
    chosen = distinct_documents(landed).join(requests, parts, "left_semi")
    chosen.write.parquet(f"{path}/staging/{name}/documents")  # read several times from here on
    run = Ingested(spark.read.schema(chosen.schema).parquet(f"{path}/staging/{name}/documents"))
    items = run.raw.withColumn("symbol", F.coalesce("symbol", F.lit(NO_SYMBOL)))
    if exists(spark, raw):
        before = spark.read.schema(items.schema).parquet(raw).join(requests, parts, "left_semi")
        items = merge_latest(before.select(*ITEM_COLUMNS), items, ITEM_KEY, ITEM_ORDER)
    items.write.partitionBy(*parts).parquet(staging)
    overwrite_partitions(spark.read.schema(items.schema).parquet(staging), raw, parts, ["item_key"])
    run.quarantine.write.parquet(f"{path}/quarantine/run={name}")
    counts = ["documents", "rows_loaded", "soft_skips", "hard_failures"]
    found = requests.join(load_counts(run, parts), parts, "left")
    return found.select(*parts, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def read_selected(spark: SparkSession, path: str) -> DataFrame:
    """The raw rows that selected ingests have stored under ``path``."""
    schema = "item_key string, report_type string, record string, source_key string, dt date, endpoint string, symbol string"
    rows = spark.read.schema(schema).parquet(f"{path}/raw")
    return rows.withColumn("symbol", F.nullif("symbol", F.lit(NO_SYMBOL))).select(*ITEM_COLUMNS)
