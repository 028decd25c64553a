"""Connected components of a graph given by its links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node but the smallest.

    ``links`` has two long columns.  Distributed union-find by alternating
    stars: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows, until all links of a component meet in one
    node.  The rounds grow with the logarithm of a component's size.  Each is
    written to the shared folder, so a lost executor costs one round.
    """
    spark = links.sparkSession
    path = new_work_dir(spark, "components")
    schema = "node long, component long"
    a, b = (F.col(c) for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    state = None
    for turn in range(10_000):
        stars.write.parquet(f"{path}/{turn}")
        stars = spark.read.schema(schema).parquet(f"{path}/{turn}")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        ways = stars.union(stars.select("component", "node")).toDF("at", "to")
        least = ways.groupBy("at").agg(F.least("at", F.min("to")).alias("least"))
        larger = ways.where("to > at").join(least, "at").select(F.col("to").alias("node"), F.col("least").alias("component")).distinct()
        smallest = larger.groupBy("node").agg(F.min("component").alias("least"))
        stars = (
            larger.join(smallest, "node")
            .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("component").alias("node"), "least"))).alias("s"))
            .select(F.col("s.node").alias("node"), F.col("s.least").alias("component"))
            .where("node != component")
            .distinct()
        )
    return stars
