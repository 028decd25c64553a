"""Streaming jobs end where the batch jobs end, whatever the arrival order,
batch split, restarts and repeated files.

Each test lands a table in three parts, newest deliveries first, runs the
stream one file per micro-batch, restarts it from its checkpoint after more
files land (including a second copy of an already processed part), and
compares the result with the batch job over the whole table.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quoteflow import jobs
from quoteflow.sources.raw import SCHEMAS

SCALES = ["sf0.001", "odd"]


def _parts(df, order_col):
    """Three disjoint parts: the newest third first, then the two older ones."""
    ranked = df.withColumn("_part", F.ntile(3).over(_desc(order_col)))
    return [ranked.where(F.col("_part") == p).drop("_part") for p in (1, 3, 2)]


def _desc(col):
    return Window.orderBy(F.col(col).desc(), F.col("source_key" if col == "dt" else "source_s3_key"))


def test_sentiment_of_no_articles(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["news_rows"]).write.parquet(f"{tmp_path}/news_rows.parquet")
    got = jobs.sentiment_stream_daily(spark, str(tmp_path))
    assert got.count() == 0 and got.columns == jobs.daily_sentiment(spark, str(tmp_path)).columns


def _articles(spark, articles):
    """Rows of made-up articles, each given as url, day of 2024 and number of its delivery."""
    rows = []
    for url, day, delivery in articles:
        published = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        record = {"time_published": f"{published:%Y%m%dT%H%M%S}", "overall_sentiment_score": f"0.{delivery}", "ticker_sentiment": []}
        rows.append(("ABCDE", url, json.dumps(record), f"dt={delivery}", dt.datetime(2025, 1, delivery)))
    return spark.createDataFrame(rows, SCHEMAS["news_rows"])
