"""Language-model scores of documents by stupid backoff over n-gram counts of the whole corpus.

The counts are too many for one machine, so they are tables partitioned by the
hash of the n-gram, and the n-grams of the documents are joined to them.  Rows
of single n-grams would take many times the space of the texts, so both sides
of the join are packed:

1. documents are dealt into slices by a hash of their id; a slice's distinct
   n-grams with their counts go to the count partitions, one packed row each;
2. a count partition adds up the counts and answers every slice's row;
3. each slice scores its documents with the answers, summed per document.

A very frequent n-gram is one entry for each slice, however many documents hold
it.  Counts leave out the scored document itself; its own n-grams would all be
known otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.mixing import n_words
from quoteflow.llm.words import WordHashes, shingle_hashes

ORDER = 3
BACKOFF = 0.4
SLICE_WORDS = 700_000
PART_WORDS = 1_500_000
#: Within its partition an n-gram is known by so many bytes of its hash.  In a full
#: partition a few n-grams share them, and get each other's counts added.
KEY_BYTES = 5
REQUESTS = "part long, slice long, size int, keys binary, counts binary"
ANSWERS = "slice long, part long, totals binary"


def _pack(values: np.ndarray, n_bytes: int) -> bytes:
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n_bytes].T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes, size: int, n_bytes: int) -> np.ndarray:
    out = np.zeros((size, 8), np.uint8)
    out[:, :n_bytes] = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(n_bytes, size).T
    return out.view("<u8").reshape(-1)


@dataclass
class SliceGrams:
    """N-grams of a slice's documents, in the order in which the count partitions know them."""

    n_words: np.ndarray  # of each document
    doc_of: np.ndarray  # of each word
    depth: np.ndarray  # words before it in its document
    gram: list[np.ndarray]  # number of the 1-, 2-, ... gram that ends at each word; -1 if the document is too short
    part: np.ndarray  # of each distinct n-gram
    key: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], order: int, parts: int) -> SliceGrams:
        memo = WordHashes()
        docs = [memo.of(text.lower().split()) for text in texts]
        size = np.fromiter(map(len, docs), np.int64, len(docs))
        words = np.concatenate([*docs, np.zeros(0, np.uint64)])
        doc_of = np.repeat(np.arange(len(docs)), size)
        depth = np.arange(len(words)) - np.repeat(np.cumsum(size) - size, size)
        held = [depth >= k for k in range(order)]
        hashes = [shingle_hashes(words, k + 1)[held[k][k:]] for k in range(order)]
        distinct, place, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        width = 2**64 // parts + 1  # a partition counts a range of hashes, so that they are in its order already
        part = distinct // np.uint64(width)
        key = distinct % np.uint64(width) >> np.uint64(max(0, width.bit_length() - 8 * KEY_BYTES))
        gram, start = [], 0
        for k in range(order):
            numbers = np.full(len(words), -1)
            numbers[held[k]] = place[start : start + len(hashes[k])]
            gram.append(numbers)
            start += len(hashes[k])
        return cls(size, doc_of, depth, gram, part.astype(np.int64), key, count)

    def requests(self, slice_: int) -> Iterator[tuple]:
        parts, begins = np.unique(self.part, return_index=True)
        for part, begin, end in zip(parts, begins, np.append(begins, len(self.part))[1:], strict=True):
            gaps = np.diff(self.key[begin:end], prepend=np.uint64(0))
            yield int(part), slice_, int(end - begin), _pack(gaps, KEY_BYTES), _pack(self.count[begin:end], 4)

    def scores(self, totals: np.ndarray, corpus_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Per document, the sum of its words' log scores and how many words matched the longest n-gram."""
        elsewhere = []
        for numbers in self.gram:
            known = numbers >= 0
            count = np.zeros(len(numbers), np.int64)
            _, place, own = np.unique(self.doc_of[known] * len(totals) + numbers[known], return_inverse=True, return_counts=True)
            count[known] = totals[numbers[known]] - own[place]
            elsewhere.append(count)
        others = np.maximum(corpus_words - self.n_words, 1)[self.doc_of]
        longest = np.minimum(self.depth + 1, len(self.gram))
        log_score = longest * np.log(BACKOFF) - np.log(others)  # of a word that no other document has
        for k, count in enumerate(elsewhere):
            seen = count > 0
            context = np.roll(elsewhere[k - 1], 1) if k else others
            log_score[seen] = np.log(count[seen] / context[seen]) + (longest[seen] - k - 1) * np.log(BACKOFF)
        full = elsewhere[-1] > 0
        return np.bincount(self.doc_of, log_score, len(self.n_words)).astype(float), np.bincount(self.doc_of[full], minlength=len(self.n_words))


def _totals(rows: pa.Table) -> pa.Table:
    """Adds up one count partition and answers each slice in its own order."""
    sizes = rows.column("size").to_numpy()
    unpacked = lambda name, n: [_unpack(x.as_py(), size, n) for x, size in zip(rows.column(name), sizes, strict=True)]
    keys = np.concatenate([np.cumsum(gaps, dtype=np.uint64) for gaps in unpacked("keys", KEY_BYTES)])
    _, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, np.concatenate(unpacked("counts", 4)))[place].astype(np.uint64)
    answers = [_pack(part, 6) for part in np.split(totals, np.cumsum(sizes)[:-1])]
    return pa.table([rows.column("slice"), rows.column("part"), pa.array(answers, pa.binary())], names=["slice", "part", "totals"])


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """How well the rest of the corpus predicts each document.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the natural logarithms of
    all words' stupid-backoff scores, summed), ``mean_log_score`` (per word,
    null without words) and ``matched`` (words whose n-gram of full length
    occurs elsewhere).  A-Z count as a-z.

    A word scores the count of the longest n-gram that ends in it and occurs in
    other documents, over the count of that n-gram's context there, times 0.4
    for each word by which the n-gram is shorter than it could be.  A word that
    occurs nowhere else scores as one that occurs once, times 0.4 more.  Null
    and empty texts score 0.  Repeated rows are documents of their own.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    words = docs.agg(F.coalesce(F.sum(n_words(F.col("text"))), F.lit(0))).first()[0]
    slices, parts = -(-words // SLICE_WORDS) or 1, max(2, -(-words // PART_WORDS))
    dealt = texts.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("long")).repartition("slice")
    in_order = lambda rows: rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    grams = lambda rows: SliceGrams.of([x.as_py() or b"" for x in rows.column("text")], order, parts)

    def ask(rows: pa.Table) -> pa.Table:
        asked = list(grams(in_order(rows)).requests(rows.column("slice")[0].as_py()))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        columns = zip(*asked, strict=True) if asked else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["part", "slice", "size", "keys", "counts"])

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = in_order(rows)
        held = grams(rows)
        sizes = np.unique(held.part, return_counts=True)[1]
        packed = answers.sort_by("part").column("totals")
        totals = np.concatenate([np.zeros(0, np.uint64), *(_unpack(x.as_py(), n, 6) for x, n in zip(packed, sizes, strict=True))]).astype(np.int64)
        log_score, matched = held.scores(totals, words)
        mean = pa.array(log_score / np.maximum(held.n_words, 1), mask=held.n_words == 0)
        return pa.table([rows.column("doc_id"), *map(pa.array, (held.n_words, log_score)), mean, pa.array(matched)], names=["doc_id", "n_words", "log_score", "mean_log_score", "matched"])

    answers = dealt.groupBy("slice").applyInArrow(ask, REQUESTS).groupBy("part").applyInArrow(_totals, ANSWERS)
    return (
        dealt.groupBy("slice")
        .cogroup(answers.groupBy("slice"))
        .applyInArrow(score, "doc_id long, n_words long, log_score double, mean_log_score double, matched long")
    )
