"""Daily news sentiment maintained continuously as articles arrive.

Each micro-batch adds the articles it brought to a log, one folder per batch,
and computes anew only the (symbol, date) days that they reach: those that any
version of one of these articles was published on.  The latest delivery of an
article counts, so a re-delivery replaces the earlier one and takes it off a
day it has left.  The days are written as the batch's daily rows; a day that
lost all its articles is written with count 0 and dropped by readers.

The log is all that is kept between batches, so no article stays in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions import utc_date
from quoteflow.operators import latest_per_key
from quoteflow.plans.staging import DELIVERY_ORDER, daily_sentiment, latest_delivery, typed_news
from quoteflow.session import exists
from quoteflow.streaming.sources import batch_folder, run_available

ARTICLE_KEY = ["symbol", "url"]
DAY_KEY = ["symbol", "date"]
#: Columns of the article log.
ARTICLES = (
    "symbol string, url string, date date, article_published_at timestamp, ticker_sentiment_score double, "
    "overall_sentiment_score double, loaded_at timestamp, source_s3_key string, record string, batch_id long"
)
#: Columns of the written days.
DAILY = "symbol string, date date, avg_ticker_sentiment double, avg_overall_sentiment double, article_count long, batch_id long"


def _among(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys are in ``wanted``; a null key equals a null."""
    found = wanted.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    return rows.join(found, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")


def _reached_days(log: DataFrame, arrived: DataFrame) -> DataFrame:
    """Daily sentiment of every day that an earlier or present version of an arrived article is on."""
    touched = _among(log.select(*ARTICLE_KEY, "date"), arrived, ARTICLE_KEY).where("date is not null").select(*DAY_KEY).distinct()
    on_them = _among(log.select(*ARTICLE_KEY, "date"), touched, DAY_KEY)
    current = latest_per_key(_among(log, on_them, ARTICLE_KEY), ARTICLE_KEY, DELIVERY_ORDER)
    days = daily_sentiment(_among(current, touched, DAY_KEY))
    return touched.join(days, DAY_KEY, "left").fillna(0, "article_count")


def start_sentiment(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Run over everything available; restartable from ``checkpoint``."""
    spark = stream.sparkSession
    log_root = f"{out_root}/articles"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        articles = typed_news(latest_delivery(batch, ARTICLE_KEY), ["record"]).select(
            *ARTICLE_KEY,
            utc_date("article_published_at").alias("date"),
            "article_published_at", "ticker_sentiment_score", "overall_sentiment_score", *DELIVERY_ORDER,
        )
        articles.write.mode("overwrite").parquet(batch_folder(log_root, batch_id))
        log = spark.read.schema(ARTICLES).parquet(log_root)
        arrived = log.where(F.col("batch_id") == batch_id)
        first = log.where(F.col("batch_id") < batch_id).isEmpty()
        days = daily_sentiment(arrived) if first else _reached_days(log, arrived)
        days.write.mode("overwrite").parquet(batch_folder(f"{out_root}/daily", batch_id))

    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_daily_sentiment(spark: SparkSession, out_root: str) -> DataFrame:
    """Current daily sentiment: each day's row from its latest batch, non-empty days."""
    if not exists(spark, f"{out_root}/daily"):  # no article has ever arrived
        return spark.createDataFrame([], DAILY).drop("batch_id")
    daily = spark.read.schema(DAILY).parquet(f"{out_root}/daily")
    w = Window.partitionBy(*DAY_KEY).orderBy(F.col("batch_id").desc())
    latest = daily.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return latest.where(F.col("article_count") > 0).select(
        *DAY_KEY, "avg_ticker_sentiment", "avg_overall_sentiment", "article_count"
    )
