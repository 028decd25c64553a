"""A Merkle manifest of a dataset: proof for each document that it is unchanged.

Every row has a leaf hash.  The leaves of a source, in ascending ``doc_id``
order, carry a tree in which a node is the hash of ``FANOUT`` children, and the
roots of all sources carry one more tree, whose root stands for the dataset.
The siblings on the way from a leaf to that root prove the row.

Trees are stored in blocks: aligned subtrees of ``LEVELS`` steps, whose roots
are the leaves of the blocks above them.  One block is one row, so a source that
fills the dataset is still many small groups.  Inside a block the nodes lie in
van Emde Boas order: the subtree is cut at half height, the upper part comes
first and then each lower one, all laid out in the same way.  Near relatives lie
close together at every scale, whatever the size of a cache line or a page, and
the place of a node follows from its level and number alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FANOUT = 16
LEVELS = 3
#: Leaves of a block.
WIDTH = FANOUT**LEVELS
DIGEST = 32

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before: binary, after: binary>>"
LEAVES = "doc_id long, tree string, leaf binary, shard int, number long"
BLOCKS = "tree string, block long, total long, nodes binary, root binary"
ROOTS = "tree string, root binary, shard int, number long"
ALL = "*"


def leaf_hash(columns: Sequence[str] = COLUMNS) -> Column:
    """Hex SHA-256 of a row: each value after its length in bytes, and ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf hash and the siblings on its way up lead to."""
    text = lambda digests: F.lower(F.hex(digests))
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(text(step["before"]), node, text(step["after"])), 256))


def _nodes_in(levels: int) -> int:
    """Nodes of a full subtree with so many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(level: int, number: np.ndarray, levels: int) -> np.ndarray:
    """Places of a level's nodes, counted from the left, in a subtree of ``levels`` levels; level 0 holds its leaves."""
    if levels == 1:
        return np.zeros_like(number)
    low = levels // 2
    if level >= low:
        return address(level - low, number, levels - low)
    span = FANOUT ** (low - 1 - level)
    return _nodes_in(levels - low) + number // span * _nodes_in(low) + address(level, number % span, low)


def _steps(leaves: int, alone: bool) -> int:
    """Steps from a block's leaves to its root; a tree of one block ends at its first single node."""
    steps = 0
    while leaves > 1 or not alone and steps < LEVELS:
        leaves, steps = -(-leaves // FANOUT), steps + 1
    return steps


def build_block(leaves: Sequence[bytes], alone: bool) -> tuple[bytes, bytes]:
    """A block's nodes in storage order, and its root."""
    steps = _steps(len(leaves), alone)
    held = np.zeros((_nodes_in(steps + 1), DIGEST), np.uint8)
    level = list(leaves)
    for k in range(steps + 1):
        held[address(k, np.arange(len(level)), steps + 1)] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, DIGEST)
        if k < steps:
            level = [hashlib.sha256(b"".join(level[i : i + FANOUT]).hex().encode()).digest() for i in range(0, len(level), FANOUT)]
    return held.tobytes(), level[0]


def block_proofs(nodes: bytes, leaves: int, alone: bool) -> list[list[dict[str, bytes]]]:
    """For each leaf of a block the siblings of every node from it up to the block's root."""
    steps = _steps(leaves, alone)
    held = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
    ways: list[list[dict[str, bytes]]] = [[] for _ in range(leaves)]
    size = leaves
    for k in range(steps):
        level = held[address(k, np.arange(size), steps + 1)].tobytes()
        beside = []
        for i in range(size):
            run = i // FANOUT * FANOUT * DIGEST
            at = i * DIGEST
            beside.append({"before": level[run:at], "after": level[at + DIGEST : run + FANOUT * DIGEST]})
        span = FANOUT**k
        for i, way in enumerate(ways):
            way.append(beside[i // span])
        size = -(-size // FANOUT)
    return ways


def _leaves_in(block: int, total: int) -> int:
    return min(WIDTH, total - block * WIDTH)


def _store_in_order(rows: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write rows sorted over all files, with the file and the running number of each."""
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("number"))
        .write.parquet(path)
    )


def _placed(stored: DataFrame) -> DataFrame:
    """Ordered rows with their ``place`` in their tree, from 0, and the tree's ``total``.

    Each file's rows of a tree are counted first, so that no task holds a tree.
    """
    parts = stored.groupBy("tree", "shard").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")  # one row per file
    before = F.sum("rows").over(tree.orderBy("shard")) - F.col("rows")
    parts = parts.select("tree", "shard", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total"))
    return stored.join(parts, ["tree", "shard"]).withColumn("place", F.col("number") + F.col("shift")).drop("shard", "number", "shift")


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            total = one.column("total")[0].as_py()
            nodes, root = build_block(one.column("leaves")[0].as_py(), total <= WIDTH)
            yield pa.RecordBatch.from_arrays([*(one.column(c) for c in ("tree", "block", "total")), pa.array([nodes]), pa.array([root])], names=["tree", "block", "total", "nodes", "root"])


def _grow(nodes: DataFrame, path: str) -> DataFrame:
    """Write the trees over ``nodes`` (``tree``, ``place``, ``total``, ``node``), one folder per tier; returns their roots."""
    spark, roots, tier = nodes.sparkSession, None, 0
    while True:
        block = F.floor(F.col("place") / WIDTH)
        gathered = nodes.groupBy("tree", block.alias("block"), "total").agg(F.sort_array(F.collect_list(F.struct("place", "node")))["node"].alias("leaves"))
        gathered.mapInArrow(_build, BLOCKS).write.parquet(f"{path}/tier={tier}")
        written = spark.read.schema(BLOCKS).parquet(f"{path}/tier={tier}")
        done = written.where(F.col("total") <= WIDTH).select("tree", "root")
        roots = done if roots is None else roots.union(done)
        above = written.where(F.col("total") > WIDTH)
        if above.isEmpty():
            return roots
        nodes = above.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / WIDTH).alias("total"), F.col("root").alias("node"))
        tier += 1


def write_manifest(docs: DataFrame, path: str, columns: Sequence[str] = COLUMNS) -> None:
    """Write the manifest of ``docs`` to a new folder.

    ``columns`` are the hashed ones, in order; others don't count.  A null
    ``source`` is a source of its own and comes first, and so does a null
    ``doc_id``.  Rows that share a source and a ``doc_id`` lie in the order of
    their hashes, so equal rows have equal neighbours in any order.  An empty
    table has a manifest without trees.
    """
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    docs.select(F.col("doc_id").cast("long"), tree.alias("tree"), F.unhex(leaf_hash(columns)).alias("leaf")).write.parquet(f"{path}/hashed")
    hashed = spark.read.schema("doc_id long, tree string, leaf binary").parquet(f"{path}/hashed")
    _store_in_order(hashed, f"{path}/leaves", ["tree", "doc_id", "leaf"])
    leaves = _placed(spark.read.schema(LEAVES).parquet(f"{path}/leaves"))
    roots = _grow(leaves.select("tree", "place", "total", F.col("leaf").alias("node")), f"{path}/sources")
    _store_in_order(roots, f"{path}/roots", ["tree"])
    _grow(_placed_roots(spark, path).select(F.lit(ALL).alias("tree"), "place", "total", F.col("root").alias("node")), f"{path}/dataset")


def _placed_roots(spark: SparkSession, path: str) -> DataFrame:
    """The root of each source with its place among all."""
    stored = spark.read.schema(ROOTS).parquet(f"{path}/roots")
    return _placed(stored.withColumnRenamed("tree", "source_tree").withColumn("tree", F.lit(ALL))).drop("tree").withColumnRenamed("source_tree", "tree")


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way from every leaf of upper blocks to the dataset's root."""
    types = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
    for batch in batches:
        for row in batch.to_pylist():
            leaves = _leaves_in(row["block"], row["total"])
            ways = [way + row["above"] for way in block_proofs(row["nodes"], leaves, row["total"] <= WIDTH)]
            first = row["block"] * WIDTH
            columns = [pa.array([row["tree"]] * leaves), pa.array(range(first, first + leaves), pa.int64()), pa.array(ways, types)]
            yield pa.RecordBatch.from_arrays(columns, names=["tree", "place", "above"])


def _descend(spark: SparkSession, path: str, tops: DataFrame) -> DataFrame:
    """Blocks of the lowest tier with the way ``above`` them; ``tops`` has that of each tree's root."""
    top = spark.read.schema(f"{BLOCKS}, tier int").parquet(path).agg(F.max("tier")).first()[0] or 0
    upper = None
    for tier in range(top, -1, -1):
        blocks = spark.read.schema(BLOCKS).parquet(f"{path}/tier={tier}")
        found = blocks.where(F.col("total") <= WIDTH).join(tops, "tree")
        if upper is not None:
            below = upper.withColumnRenamed("place", "block")
            found = found.unionByName(blocks.where(F.col("total") > WIDTH).join(below, ["tree", "block"]))
        if tier:
            upper = found.mapInArrow(_ways, f"tree string, place long, above {STEPS}")
    return found


def _document_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of the lowest blocks."""
    types = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].as_py() for name in ("block", "total", "nodes", "above")}
            held = batch.column("rows")[k].values
            ways = [way + row["above"] for way in block_proofs(row["nodes"], len(held), row["total"] <= WIDTH)]
            kept = [held.field(name) for name in ("doc_id", "leaf", "received")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([batch.column("tree")[k].as_py()] * len(held)), pa.array(ways, types)], names=["doc_id", "leaf", "received", "tree", "proof"])


def check_documents(spark: SparkSession, path: str, received: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Hold received documents against the manifest at ``path``.

    Returns one row for each recorded row: ``doc_id``, ``leaf``, ``subroot``
    (of its source), ``root``, ``proof`` (per level the digests before and
    after its node, from the leaf up), ``folded_root`` (where the received row
    leads with these siblings) and ``verified``.

    A row that didn't arrive has no ``folded_root`` and isn't verified.  Where
    several rows share a ``doc_id``, each recorded one is held against an equal
    received one if there is any, else against the one with the smallest hash.
    Received rows with an unknown ``doc_id`` are left out.
    """
    arrived = received.select(F.col("doc_id").cast("long").alias("id"), F.unhex(leaf_hash(columns)).alias("received")).distinct()
    other = arrived.groupBy("id").agg(F.min("received").alias("other"))
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    held = (
        _placed(spark.read.schema(LEAVES).parquet(f"{path}/leaves"))
        .join(arrived, same_id & (F.col("leaf") == F.col("received")), "left").drop("id")
        .join(other, same_id, "left")
        .select("tree", F.floor(F.col("place") / WIDTH).alias("block"), "place", "doc_id", "leaf", F.coalesce("received", "other").alias("received"))
    )
    rows = held.groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("place", "doc_id", "leaf", "received"))).alias("rows"))

    root = spark.read.schema(BLOCKS).parquet(f"{path}/dataset").where(F.col("total") <= WIDTH).select(F.lower(F.hex("root")).alias("root"))
    start = spark.range(1).select(F.lit(ALL).alias("tree"), F.array().cast(STEPS).alias("above"))
    to_root = _descend(spark, f"{path}/dataset", start).mapInArrow(_ways, f"tree string, place long, above {STEPS}")
    roots = _placed_roots(spark, path)
    tops = roots.join(to_root.select("place", "above"), "place").select("tree", "above")
    proofs = _descend(spark, f"{path}/sources", tops).join(rows, ["tree", "block"]).mapInArrow(
        _document_proofs, f"doc_id long, leaf binary, received binary, tree string, proof {STEPS}"
    )
    text = lambda c: F.lower(F.hex(c))
    return (
        proofs.join(roots.select("tree", text("root").alias("subroot")), "tree")
        .select("doc_id", text("leaf").alias("leaf"), "subroot", root.scalar().alias("root"), "proof", fold(text("received"), F.col("proof")).alias("folded_root"))
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
    )
