"""The document archive: one landed document per endpoint, symbol and run date.

Layout: ``endpoint=<e>/symbol=<s or _none>/dt=<YYYY-MM-DD>/`` holding the
document text.  The folder is the archive key, reported as
``endpoint=<e>/symbol=<s>/dt=<d>/response.json``; Spark's partitioned text
writer names the single file inside it.  Writes to an archive that exists use
dynamic partition overwrite, so a rerun replaces only the keys it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.plans.payloads import NO_SYMBOL
from quoteflow.session import exists

DOCUMENT_NAME = "response.json"
PARTITIONS = ["endpoint", "symbol", "dt"]
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def archive_key(endpoint, symbol, dt) -> F.Column:
    """The archive key of a document from its endpoint, symbol and run date."""
    return F.concat(
        F.lit("endpoint="), endpoint, F.lit("/symbol="), symbol,
        F.lit("/dt="), F.date_format(dt, "yyyy-MM-dd"), F.lit("/" + DOCUMENT_NAME),
    )


def archive_write(valid_documents: DataFrame, root: str) -> None:
    """Store documents under their key; where payloads share a key the greatest
    text is kept.  Only the keys present are replaced.

    Rows are clustered by key before the write so each key folder receives
    exactly one file.  Replacing folders is left to the end of the job, one
    after another; a new archive has none to replace, so there each task puts
    its own files in place.
    """
    docs = valid_documents.select(
        "endpoint", F.coalesce("symbol", F.lit(NO_SYMBOL)).alias("symbol"), "dt", "payload"
    )
    one = docs.groupBy(*PARTITIONS).agg(F.max("payload").alias("value"))
    writer = one.repartition(*PARTITIONS).write.partitionBy(*PARTITIONS)
    if exists(valid_documents.sparkSession, root):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root)
    else:
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").text(root)


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive back as (endpoint, symbol, dt, payload, source_key).

    The keys are partition columns with declared types, so ``0012345`` stays
    text and ``^GSPC`` comes back as written.  Each file is read whole; the
    writer's single trailing newline is removed.

    Spark would list each symbol's folder in a task of its own; here a task
    lists many of them.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        files = spark.read.schema("value string, endpoint string, symbol string, dt string").text(root, wholetext=True)
    finally:
        spark.conf.set(LISTING_TASKS, before)
    text = F.col("value")
    payload = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    rows = files.select(
        "endpoint", "symbol", F.col("dt").cast("date").alias("dt"), payload.alias("payload")
    )
    return rows.withColumn("source_key", archive_key(F.col("endpoint"), F.col("symbol"), F.col("dt")))
