"""Groups of near-equal documents: an exact Jaccard join on word shingles.

A document is the set of its five-word shingles, and two documents link when
the sets' intersection is at least 80 % of their union.  Equal sets are merged
first.  Two filters then choose pairs to verify exactly:

* min-hash bands deal similar sets to the same bucket.  With 50 bands of five
  hashes a link at the threshold is in no bucket with a chance of about 2e-9.
* inside a bucket, shingles are hashed into groups, and a set becomes the point
  of its group counts.  The sum of two points' smaller coordinates bounds the
  intersection from above.  An R-tree over the points applies the bound to
  whole boxes before single points.

A bucket of k near copies would give k * k pairs.  So each member is first
verified against the bucket's smallest only, and the R-tree looks for pairs
between groups that this left apart.  A large bucket is dealt into blocks of
bounded size, and each pair of blocks is one task's work.  A task keeps only
links that join groups, so unlike families cost time but no memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.components import connected_components
from quoteflow.llm.words import WordHashes, shingle_hashes, text_slices
from quoteflow.session import new_work_dir

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_HASHES = 50, 5
GROUPS = 256
LEAF = 16
#: Shingles and group counts in one block of a bucket, about 32 MB.
BLOCK = 4_000_000
SETS = "doc_id long, n_shingles long, digest binary, bands array<long>"


def shingle_set(text: bytes, memo: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer words than a shingle count as one, no words as none."""
    words = memo.of(text.lower().split())
    return np.unique(shingle_hashes(words, min(SHINGLE_WORDS, len(words) or 1)))


def _random_numbers() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(1).integers(0, 2**32, (2, BANDS * BAND_HASHES, 1), dtype=np.uint32)
    return draw[0], draw[1] | np.uint32(1)


def band_keys(shingles: np.ndarray, numbers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One key per band, from the least of its shingles under each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * BAND_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 2048):
        np.minimum(least, ((short[start : start + 2048] ^ numbers[0]) * numbers[1]).min(axis=1), out=least)
    rows = least.reshape(BANDS, BAND_HASHES).astype(np.uint64)
    return shingle_hashes(np.concatenate([np.arange(BANDS, dtype=np.uint64)[:, None], rows], axis=1).T.copy(), BAND_HASHES + 1)[0].view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo, numbers = WordHashes(), _random_numbers()
    for batch in batches:
        for start, end, texts in text_slices(batch):
            sets = [shingle_set(text, memo) for text in texts]
            keys = [band_keys(s, numbers) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(start, end - start),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = WordHashes()
    for batch in batches:
        for start, end, texts in text_slices(batch):
            sets = [shingle_set(text, memo).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, end - start), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    place = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = int((large[place] == small).sum())
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = ((np.frombuffer(x.as_py(), np.uint64) for x in batch.column(c)) for c in ("set_a", "set_b"))
        yield batch.select(["a", "b"]).filter(pa.array([linked(*pair) for pair in zip(*sets, strict=True)], pa.bool_()))


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets link."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(_verified, "a long, b long")


def group_counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)


class CountTree:
    """R-tree over group counts: boxes of ``LEAF`` points or boxes, each with its upper corner."""

    def __init__(self, points: np.ndarray) -> None:
        self.sizes = points.sum(axis=1)
        self.order = np.argsort(self.sizes, kind="stable")
        self.levels = [points[self.order]]
        while len(self.levels[-1]) > LEAF:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), LEAF), axis=0))

    def near(self, point: np.ndarray) -> np.ndarray:
        """Numbers of all points whose set may link to the set of ``point``."""
        size = point.sum()
        held = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners = self.levels[depth][held]
            bound = np.minimum(corners, point).sum(axis=1)
            if depth:  # a set of at least the bound's size must share it with ``point``
                held = held[100 * bound >= PERCENT * size]
                held = (held[:, None] * LEAF + np.arange(LEAF)).ravel()
                held = held[held < len(self.levels[depth - 1])]
            else:
                union = size + self.sizes[self.order[held]] - bound
                held = held[100 * bound >= PERCENT * union]
        return self.order[held]


def in_blocks(parted: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, once for each pair of blocks ``first`` <= ``second`` to compare.

    ``parted`` has ``key``, ``doc_id``, ``n_shingles`` and ``component``.
    """
    bucket = Window.partitionBy("key")
    blocks = F.ceil(F.sum(F.col("n_shingles") + GROUPS).over(bucket) / BLOCK)
    return (
        parted.select("*", F.min("component").over(bucket).alias("low"), F.max("component").over(bucket).alias("high"), F.count("*").over(bucket).alias("members"), blocks.alias("blocks"))
        .where("low != high and members > 2")  # a pair has been verified already
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "doc_id", "component")
    )


def _links_across(rows: pa.Table) -> pa.Table:
    """Links that join different components, between two blocks of a bucket or inside one."""
    ids, parts, blocks = (rows.column(c).to_numpy().copy() for c in ("doc_id", "component", "block"))
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in rows.column("shingles")]
    inside = rows.column("first")[0] == rows.column("second")[0]
    ones, others = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
    found = []
    if inside or blocks.min() != blocks.max():
        tree = CountTree(np.stack([group_counts(sets[n]) for n in others]))
        for k in ones:
            for n in others[tree.near(group_counts(sets[k]))]:
                if parts[n] != parts[k] and (n > k or not inside) and linked(sets[k], sets[n]):
                    found.append((ids[k], ids[n]))
                    parts[parts == parts[n]] = parts[k]
    return pa.table(np.array(found, np.int64).reshape(-1, 2).T.tolist(), names=["a", "b"]).cast(pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def group_similar_texts(docs: DataFrame) -> DataFrame:
    """The group of near-equal documents that each document belongs to.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links.  A-Z count as a-z.  A text of one to four
    words is one shingle; a null or wordless text has none and stays alone.
    Rows that share a ``doc_id`` share its component, and rows without one have
    none.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "similar-texts")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    texts.mapInArrow(_signatures, SETS).write.parquet(f"{path}/signatures")
    signed = spark.read.schema(SETS).parquet(f"{path}/signatures")

    filled = signed.where("n_shingles > 0 and doc_id is not null")
    equal = filled.groupBy("digest").agg(F.min("doc_id").alias("first"))
    twins = filled.select("doc_id", "digest").join(equal, "digest").where("doc_id != first").select("doc_id", "first")
    bucket = Window.partitionBy("key")
    buckets = "key long, doc_id long, n_shingles long, leader long"
    (
        filled.join(twins.select("doc_id").distinct(), "doc_id", "left_anti")
        .select("doc_id", "n_shingles", F.explode("bands").alias("key"))
        .select("key", "doc_id", "n_shingles", F.min("doc_id").over(bucket).alias("leader"), F.max("doc_id").over(bucket).alias("last"))
        .where("leader != last")
        .select("key", "doc_id", "n_shingles", "leader")
        .write.parquet(f"{path}/buckets")
    )
    dealt = spark.read.schema(buckets).parquet(f"{path}/buckets")
    texts.join(dealt.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id long, shingles binary").write.parquet(f"{path}/sets")
    sets = spark.read.schema("doc_id long, shingles binary").parquet(f"{path}/sets")

    leaders = dealt.where("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    verify(leaders, sets).write.parquet(f"{path}/links/step=1")
    links = spark.read.schema("a long, b long").parquet(f"{path}/links/step=1")
    known = connected_components(links)
    parted = dealt.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    across = in_blocks(parted).join(sets, "doc_id").groupBy("key", "first", "second").applyInArrow(_links_across, "a long, b long")
    across.write.parquet(f"{path}/links/step=2")
    every = links.union(spark.read.schema("a long, b long").parquet(f"{path}/links/step=2")).union(twins.select("doc_id", "first"))
    return (
        signed.select("doc_id", "n_shingles")
        .join(connected_components(every).withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
