"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix by its weight, but no more than a set
number of epochs of its own words.  What a clamped source cannot take goes to
the others by weight, until no source is above its cap.  With the sources in
order of cap over weight, the level at which the mix is full is the largest of
the levels found by clamping the first 0, 1, 2, ... sources, so a running sum
replaces the repeated redistribution.

Documents are then taken whole: ``target / size`` full repetitions each, and a
seeded choice of documents for the fractional one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
STRATUM_DOCS = 5_000
#: Seeded choices of a stratum's large documents, of which the best is taken.
CHOICES = 64


def n_words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """One row per source with its ``source_size``, ``docs`` and ``target`` in words."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
        .withColumn("weight", weight)
        .withColumn("ratio", cap / F.col("weight"))
        .withColumn("room", F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("level", F.col("room") / F.sum("weight").over(onwards))
        .withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "docs", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Sources in code-point order, null last, weigh ``weights``, repeating; the
    mix holds ``share`` times all words.  Returns ``doc_id``, ``size``
    (words), ``source_size``, ``target`` (of its source), ``copies`` and
    ``taken`` (``size * copies``).

    The fractional repetition is drawn in strata of about ``STRATUM_DOCS``
    documents of one source.  Documents of over 1 % of a stratum are drawn one
    by one, ``CHOICES`` times, and the draw counts that the others can best
    fill up to the stratum's share.  They do so in a seeded random order, so
    the source comes near its target and no window holds a whole source.  The draw depends on ``doc_id`` and ``seed`` alone.  Null and
    empty texts have size 0; equal rows with one ``doc_id`` count each.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", n_words(F.col("text")).alias("size"))
    targets = source_targets(sized, weights, share, max_epochs).withColumnRenamed("source", "of_source")
    draw = F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit(seed))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    drawn = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .drop("of_source")
        .withColumn("whole", F.floor(rate + 1e-9))
        .withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .withColumn("draw", draw)
        .withColumn("stratum", F.pmod(F.xxhash64("draw"), F.ceil(F.col("docs") / STRATUM_DOCS)))
    )
    stratum = Window.partitionBy("source", "stratum")
    filled = stratum.orderBy("large", "draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = lambda k: F.col("large") & (F.shiftrightunsigned(F.xxhash64("draw", k), 11) / F.lit(float(2**53)) < F.col("part"))
    total = lambda taken: F.sum(F.when(taken, F.col("size")).otherwise(0)).over(stratum)
    lefts = F.array(*[F.col("part") * F.col("words") - total(chosen(F.lit(k))) for k in range(CHOICES)])
    missed = F.transform("lefts", lambda left, k: F.struct(F.greatest(-left, left - F.col("small_words"), F.lit(0.0)), k.alias("choice")))
    return (
        drawn.withColumn("words", F.sum("size").over(stratum))
        .withColumn("large", F.col("size") * 100 > F.col("words"))
        .withColumn("small_words", total(~F.col("large")))
        .withColumn("lefts", lefts)
        .withColumn("choice", F.array_min(missed)["choice"])
        .withColumn("large_taken", chosen(F.col("choice")))
        .withColumn("left", F.get("lefts", "choice"))
        .withColumn("small_taken", ~F.col("large") & (F.sum("size").over(filled) - F.col("size") / 2 <= F.col("left")))
        .withColumn("copies", F.col("whole") + (F.col("large_taken") | F.col("small_taken")).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )
