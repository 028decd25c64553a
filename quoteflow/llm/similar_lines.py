"""Removing lines that a corpus repeats, also when they differ a little.

A line is the set of its five-character shingles.  Lines link when the sets'
intersection is at least 80 % of their union, and one line of each connected
component stays.  Candidates come from min-hash bands: with 20 bands of six
hashes a link at the threshold is in no bucket with a chance of about 0.2 %,
and unrelated lines, which share common words, seldom meet.

The lines of a bucket are first compared with its hub, the line that has most
company in all its buckets, which unites most copies of one original.  Lines
still in different components are then compared with one another.  Every pair
is first held against bitmaps of the shingles: differing bits can't outnumber
differing shingles, so this leaves out no pair that links, and few others are
compared in full.  Lines are hashed and compared in Arrow batches inside the
tasks; Spark deals out lines, buckets and pairs.  Equal lines are one node of
the graph from the start, so a line that fills the corpus is combined in each
task first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.components import connected_components
from quoteflow.llm.words import shingle_hashes
from quoteflow.session import new_work_dir

SHINGLE = 5
PERCENT = 80
BANDS, BAND_HASHES = 20, 6
#: Odd factors, each of which puts the shingles' hashes in another order.
ORDERS = np.random.default_rng(7).integers(0, 2**31, BANDS * BAND_HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
#: 64-bit words of a line's bitmap.
WORDS = 16
WORD_NAMES = [f"w{k}" for k in range(WORDS)]
#: Lines that one task compares with the others of their bucket.
BLOCK = 1_000
#: Slices of a batch are small enough for a core's cache; a pair's number in its slice takes 14 bits.
SLICE_CHARS, SLICE_ROWS = 100_000, 2**14


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with a word: ``doc_id``, ``line`` (position), ``text`` in lower case, and ``node``, its hash."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return split.select("doc_id", "line", F.lower(F.trim("text")).alias("text")).where("text rlike '\\\\S'").withColumn("node", F.xxhash64("text"))


def _slices(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple[int, int]]:
    """Row ranges of bounded length in characters and rows, or single long rows."""
    chars = np.cumsum(sum(np.diff(np.frombuffer(_binary(batch, c).buffers()[1], np.int64)[: batch.num_rows + 1]) for c in columns))
    start = 0
    while start < batch.num_rows:
        room = SLICE_CHARS + (chars[start - 1] if start else 0)
        end = min(max(start + 1, int(np.searchsorted(chars, room))), start + SLICE_ROWS)
        yield start, end
        start = end


def _binary(batch: pa.RecordBatch, column: str) -> pa.Array:
    return pa.concat_arrays([batch.column(column).cast(pa.large_binary())])


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lines' shingles, line by line, and how many each has; a shorter line is one shingle."""
    lines = [line.ljust(SHINGLE, "\0") for line in lines]
    count = np.fromiter(map(len, lines), np.int64, len(lines)) - SHINGLE + 1
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    within = np.ones(len(codes), bool)
    ends = np.cumsum(count + SHINGLE - 1)
    for k in range(1, SHINGLE):
        within[ends - k] = False
    return shingle_hashes(codes, SHINGLE)[within[: len(codes) - SHINGLE + 1]], count


def _min_hashes(lines: list[str]) -> np.ndarray:
    """The least hash of each line's shingles in each order, one row for each order."""
    hashes, count = shingles(lines)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(count) - count
    return np.stack([np.minimum.reduceat(short * order, starts) for order in ORDERS])


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key`` and ``node`` for every band of each distinct line of a batch."""
    for batch in batches:
        first = np.unique(batch.column("node").to_numpy(), return_index=True)[1]
        batch = batch.take(pa.array(first))
        for start, end in _slices(batch, "text"):
            part = batch.slice(start, end - start)
            least = _min_hashes(part.column("text").to_pylist()).astype(np.uint64)
            for band in range(BANDS):
                row = np.stack([np.full(end - start, band, np.uint64), *least[band * BAND_HASHES : (band + 1) * BAND_HASHES]])
                key = shingle_hashes(row.T.reshape(-1), BAND_HASHES + 1)[:: BAND_HASHES + 1]
                yield pa.record_batch([pa.array(key.view(np.int64)), part.column("node")], names=["key", "node"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node``, ``size`` (shingles, repeats counted) and the words of a bitmap in which each shingle sets one bit."""
    for batch in batches:
        for start, end in _slices(batch, "text"):
            part = batch.slice(start, end - start)
            hashes, count = shingles(part.column("text").to_pylist())
            bits = np.zeros((end - start, 64 * WORDS), bool)
            bits[np.repeat(np.arange(end - start), count), hashes % np.uint64(64 * WORDS)] = True
            words = np.packbits(bits, axis=1).view(np.int64)
            yield pa.record_batch([part.column("node"), pa.array(count), *map(pa.array, words.T.copy())], names=["node", "size", *WORD_NAMES])


def _may_link(a: str, b: str) -> Column:
    """Whether two bitmaps differ in no more bits than the shingles of linked lines."""
    apart = reduce(add, (F.bit_count(F.col(f"{a}.{word}").bitwiseXOR(F.col(f"{b}.{word}"))) for word in WORD_NAMES))
    return apart * (100 + PERCENT) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (100 - PERCENT)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs ``a`` and ``b`` whose shingle sets reach the threshold."""
    for batch in batches:
        for start, end in _slices(batch, "text_a", "text_b"):
            part = batch.slice(start, end - start)
            sets = []
            for column in ("text_a", "text_b"):
                hashes, count = shingles(part.column(column).to_pylist())
                pair = np.repeat(np.arange(end - start, dtype=np.uint64), count)
                keys = np.sort(pair << np.uint64(50) | hashes >> np.uint64(14))
                sets.append(keys[np.append(True, keys[1:] != keys[:-1])])
            both = np.sort(np.concatenate(sets))
            common = both[1:][both[1:] == both[:-1]]
            sizes = [np.bincount((keys >> np.uint64(50)).astype(np.int64), minlength=end - start) for keys in (both, common)]
            yield part.select(["a", "b"]).filter(pa.array(100 * sizes[1] >= PERCENT * (sizes[0] - sizes[1])))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs of nodes ``a`` and ``b`` that link."""
    read = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return read.select("a", "b", "text_a", "text_b").mapInArrow(_linked, "a long, b long")


def _placed(known: DataFrame, rows: DataFrame, node: str, component: str) -> DataFrame:
    """The rows with the component of a node, which is the node itself if nothing links it."""
    return rows.join(known.toDF(node, "_found"), node, "left").withColumn(component, F.coalesce("_found", node)).drop("_found")


def _hub_pairs(met: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Pairs of a bucket's hub and its other lines that may link."""
    company = met.groupBy("node").agg(F.sum("members").alias("company"))
    hub = F.max(F.struct("company", "node")).over(Window.partitionBy("key"))["node"]
    pairs = met.join(company, "node").select("node", hub.alias("hub")).where("node != hub")
    pairs = pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    return pairs.join(bitmaps.toDF("b", "bits_b"), "b").join(bitmaps.toDF("a", "bits_a"), "a").where(_may_link("bits_a", "bits_b")).select("a", "b")


def _pairs_apart(met: DataFrame, known: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Pairs of lines that share a bucket, are in different components, and may link.

    A large bucket is dealt over tasks: each compares a block of its lines with all.
    """
    bucket = Window.partitionBy("key")
    apart = (
        _placed(known, met, "node", "component")
        .select("*", F.min("component").over(bucket).alias("low"), F.max("component").over(bucket).alias("high"))
        .where("low != high")
        .select("key", "node", "component", F.ceil(F.col("members") / BLOCK).alias("blocks"))
        .join(bitmaps, "node")
    )
    one = apart.select("key", F.pmod("node", "blocks").alias("block"), F.col("node").alias("a"), F.col("component").alias("of_a"), F.col("bits").alias("bits_a"))
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    other = apart.select("key", block, F.col("node").alias("b"), F.col("component").alias("of_b"), F.col("bits").alias("bits_b"))
    return one.join(other, ["key", "block"]).where((F.col("of_a") < F.col("of_b")) & _may_link("bits_a", "bits_b")).select("a", "b").distinct()


def _components(lines: DataFrame, path: str) -> DataFrame:
    """``node`` and ``component`` of every line that links with a smaller one."""
    spark = lines.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    bucket = Window.partitionBy("key")
    dealt = lines.select("node", "text").mapInArrow(_bucket_keys, "key long, node long")
    shared = dealt.select("*", F.min("node").over(bucket).alias("low"), F.max("node").over(bucket).alias("high")).where("low != high")
    met = stored(shared.select("key", "node").distinct().select("*", F.count("*").over(bucket).alias("members")), "met")
    texts = stored(lines.select("node", "text").join(met.select("node").distinct(), "node", "left_semi").distinct(), "texts")
    words = texts.mapInArrow(_bitmaps, ", ".join(f"{name} long" for name in ["node", "size", *WORD_NAMES]))
    bitmaps = stored(words.select("node", F.struct("size", *WORD_NAMES).alias("bits")), "bitmaps")
    known = connected_components(_links(_hub_pairs(met, bitmaps), texts))
    return connected_components(known.toDF("a", "b").union(_links(_pairs_apart(met, known, bitmaps), texts)))


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Which lines of each document repeat a line that stays.

    Returns ``doc_id``, ``n_lines`` (lines with a word), ``n_repeated`` and
    ``repeated``, the positions of the lines to remove, from 0.  Of each
    component the first line by ``doc_id`` and position stays.  Case and outer
    spaces don't count.  A null or blank text has no lines.  Rows that share a
    ``doc_id`` are one document here, and equal positions in them one line.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "similar-lines")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    lines = _lines(docs)
    components = _components(lines, path)
    component = F.coalesce("component", "node")
    placed = lines.select("doc_id", "line", "node").join(components, "node", "left").select("doc_id", "line", component.alias("component"))
    placed.write.parquet(f"{path}/lines")
    placed = spark.read.schema("doc_id long, line int, component long").parquet(f"{path}/lines")
    first = placed.groupBy("component").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    place = F.struct("doc_id", "line")
    repeated = placed.join(first, "component", "left").withColumn("again", F.coalesce(place != F.col("first"), F.lit(False)))
    found = repeated.groupBy("doc_id").agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_set(F.when(F.col("again"), F.col("line")))).alias("repeated"))
    none = F.array().cast("array<int>")
    return (
        docs.select("doc_id").distinct()
        .join(found.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")), "left")
        .select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"), F.coalesce("repeated", none).alias("repeated"))
    )


def remove_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents without the lines that :func:`find_repeated_lines` names."""
    kept = F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("_repeated", k))
    gone = repeated.where("n_repeated > 0").select(F.col("doc_id").alias("_of"), F.col("repeated").alias("_repeated"))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_of")), "left").withColumn("text", text).select(*docs.columns)
