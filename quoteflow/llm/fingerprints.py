"""Document fingerprints that can be merged and compared across very unequal texts.

A fingerprint is a threshold-scaled sketch: of the hashes of a text's five-word
shingles it keeps all below a fixed share of the hash range.  The same shingle
is kept in every text or in none, so the share of one fingerprint that another
holds estimates how much of the text the other contains, however much longer
that is.  A text too short to have ``LEAST`` hashes below the threshold keeps its
``LEAST`` smallest ones, or all if it has fewer.

All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: One of so many hashes lies below the threshold.
SCALE = 8
LEAST = 64
THRESHOLD = -(2**63) + 2**64 // SCALE
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` names it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(hashes: Column) -> Column:
    """The hashes that a fingerprint keeps of any set of them, in ascending order."""
    below = lambda kept: F.when(F.size(kept) >= LEAST, kept)
    few = F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST)
    return F.coalesce(_with(F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < THRESHOLD))), below), few)


def _shingles(words: Column) -> Column:
    places = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1))))
    return F.coalesce(F.transform(places, lambda k: F.xxhash64(F.slice(words, k, SHINGLE))), F.array().cast("array<long>"))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: hashes in ascending order.

    Case and the kind of white space don't count.  A text of fewer than five
    words is one shingle; a null or blank one has an empty fingerprint.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE_SPACE), lambda word: word != "")
    return _with(_with(words, _shingles), sketch)


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two texts taken together."""
    return _with(F.array_union(a, b), sketch)


def _reach(kept: Column) -> Column:
    """The largest hash up to which a fingerprint is known to be complete."""
    return F.when(F.size(kept) < LEAST, F.lit(2**63 - 1)).otherwise(F.greatest(F.lit(THRESHOLD - 1), F.array_max(kept)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text has, from 0 to 1.

    Equal fingerprints, empty ones included, give 1.  Where only one is empty,
    or none of its hashes can be compared, the result is 0.
    """

    def compared(reach: Column) -> Column:
        inside = lambda kept: F.filter(kept, lambda h: h <= reach)
        smaller = F.least(F.size(inside(a)), F.size(inside(b)))
        return F.coalesce(F.try_divide(F.size(F.array_intersect(inside(a), inside(b))), smaller), F.lit(0.0))

    return F.when(a == b, F.lit(1.0)).otherwise(_with(F.least(_reach(a), _reach(b)), compared))


def to_text(kept: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """All documents with their ``fingerprint``, which replaces a column of that name; repeated rows stay."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))
