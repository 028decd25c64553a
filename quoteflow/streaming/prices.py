"""Continuous upsert of price deliveries into the keyed raw price table.

A streaming aggregation keeps, in the checkpointed state store, the greatest
delivery per (symbol, date) by (loaded_at, source_s3_key, record).  Each
micro-batch emits the keys it touched with their current winner, so an older
delivery arriving late can never replace a newer one, whatever the arrival
order or batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import latest_per_key
from quoteflow.plans.staging import DELIVERY_ORDER
from quoteflow.streaming.sources import batch_folder, run_available

KEYS = ["symbol", "date"]
COLUMNS = ["symbol", "date", "record", "source_s3_key", "loaded_at"]


def latest_deliveries(stream: DataFrame) -> DataFrame:
    """The running winner per key as a streaming aggregate (update mode)."""
    return stream.groupBy(*KEYS).agg(F.max(F.struct(*DELIVERY_ORDER)).alias("_w"))


def start_price_upsert(stream: DataFrame, table_root: str, checkpoint: str) -> None:
    """Run the upsert over everything available; restartable from ``checkpoint``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*KEYS, "_w.*").select(*COLUMNS)
        rows.write.mode("overwrite").parquet(batch_folder(f"{table_root}/changes", batch_id))

    writer = latest_deliveries(stream).writeStream.outputMode("update").foreachBatch(write_batch)
    run_available(writer, checkpoint)


def read_price_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The keyed raw price table: each key's row from its latest batch."""
    changes = spark.read.parquet(f"{table_root}/changes").select(*COLUMNS)
    return latest_per_key(changes, KEYS, DELIVERY_ORDER)
