"""Finding benchmark items in training documents with a BM25 index of the items.

Every passage of every document queries the index.  A term's weight in an item
is its BM25 impact divided by the item's own total, so a score is the share of
the item that the passage holds, and one threshold suits all items.  Retrieval
is block-max WAND: it jumps over items whose terms' upper bounds, first of
whole posting lists and then of blocks, can't reach the threshold.

Most passages are ruled out before that by the same kind of bound, for many
passages at once.  An item's frequent terms alone stay below the threshold, so
a match also needs enough of its rarer ones.

A retrieved item counts as leaked when the passage repeats the wording of both
its question and its answer.  Short items must be repeated word for word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm.words import REMEMBERED, text_slices
from quoteflow.session import new_work_dir

K1, B = 1.2, 0.75
BLOCK = 64
ITEMS_AT_ONCE = 20_000
#: Items of fewer terms must be repeated word for word.
SHORT = 8
#: A phrase of one or two words says nothing about where it comes from.
MIN_WORDS = 3
THRESHOLD = 0.6
MIN_OVERLAP = 0.5
NOT_A_WORD = re.compile(r"\W+")
#: Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = "\u0e01-\u0e30\u0e32\u0e33\u0e40-\u0e46\u0e81-\u0eb0\u0eb2\u0eb3\u0ec0-\u0ec6\u1000-\u102a\u1780-\u17b3\u3041-\u3096\u30a1-\u30fa\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
BETWEEN_UNSPACED = re.compile(rf"(?=[{UNSPACED}])|(?<=[{UNSPACED}])(?=\w)")
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def split_words(text: bytes) -> list[bytes]:
    """Words between white space; letters of scripts without spaces are words of their own."""
    return (text if text.isascii() else BETWEEN_UNSPACED.sub(" ", text.decode()).encode()).split()


def terms(text: str) -> list[str]:
    """Lower-case words without punctuation."""
    words = (NOT_A_WORD.sub("", word.decode().lower()) for word in split_words(text.encode()))
    return [word for word in words if word]


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """Splits an item before its answer: what follows the last question mark, or else its last sentence."""
    parts = r"(?s)^(.*[?？]|.*[.!:\n。！](?=\s*\S))(.*)$"
    split = text.rlike(parts)
    return F.when(split, F.regexp_extract(text, parts, 1)).otherwise(text), F.when(split, F.regexp_extract(text, parts, 2)).otherwise("")


@dataclass
class Postings:
    """Items that hold a term, in order, with impacts and the highest impact of each block."""

    items: list[int]
    impacts: list[float]
    tops: list[float]
    top: float


@dataclass
class ItemStatistics:
    """What BM25 weighs terms by: the number of items, their usual length, and how many hold each term."""

    items: int
    usual: float
    holders: Mapping[str, int]


class ItemIndex:
    """BM25 index of items given as ``(question terms, answer terms)``.

    ``statistics`` covers all items if these are only some of them.
    """

    def __init__(self, items: list[tuple[list[str], list[str]]], threshold: float, statistics: ItemStatistics | None = None) -> None:
        self.threshold = threshold
        self.parts = items
        counts = [Counter(question + answer) for question, answer in items]
        holders = Counter(term for count in counts for term in count)
        self.number = {term: k for k, term in enumerate(holders)}
        sizes = [sum(count.values()) for count in counts]
        self.longest = max(sizes, default=1)
        known = statistics or ItemStatistics(len(items), sum(sizes) / max(1, len(sizes)), holders)
        rarity = {term: np.log1p((known.items - known.holders[term] + 0.5) / (known.holders[term] + 0.5)) for term in holders}
        usual = max(1.0, known.usual)
        lists: list[list[tuple[int, float]]] = [[] for _ in holders]
        self.needed = np.zeros(len(items))
        rare: list[tuple[int, int, float]] = []
        for item, count in enumerate(counts):
            impact = {t: rarity[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * sizes[item] / usual)) for t, n in count.items()}
            total, common, rarer = sum(impact.values()), 0.0, False
            for term in sorted(impact, key=lambda t: (rarity[t], t)):
                share = impact[term] / total
                lists[self.number[term]].append((item, share))
                rarer = rarer or common + share > threshold / 2
                if rarer:
                    rare.append((self.number[term], item, share))
                else:
                    common += share
            self.needed[item] = threshold - common
        self.postings = [self._blocks(found) for found in lists]
        rare.sort()
        self.rare_items = np.array([r[1] for r in rare], np.int64)
        self.rare_shares = np.array([r[2] for r in rare])
        self.rare_ends = np.searchsorted([r[0] for r in rare], np.arange(len(lists) + 1))

    @staticmethod
    def _blocks(found: list[tuple[int, float]]) -> Postings:
        impacts = [share for _, share in found]
        tops = [max(impacts[k : k + BLOCK]) for k in range(0, len(impacts), BLOCK)]
        return Postings([item for item, _ in found], impacts, tops, max(tops))

    def promising(self, windows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Windows that hold enough rare terms of some item; term ``numbers`` lie in ``windows``."""
        begins = self.rare_ends[numbers]
        many = self.rare_ends[numbers + 1] - begins
        place = np.repeat(begins - np.cumsum(many) + many, many) + np.arange(many.sum())
        places = len(self.rare_items) or 1
        once = np.unique(np.repeat(windows, many) * places + place)
        window, place = once // places, once % places
        pairs, pair = np.unique(window * len(self.parts) + self.rare_items[place], return_inverse=True)
        held = np.bincount(pair, self.rare_shares[place], len(pairs))
        return np.unique(pairs[held >= self.needed[pairs % len(self.parts)] - 1e-9] // len(self.parts))

    def search(self, numbers: set[int]) -> list[tuple[int, float]]:
        """All items whose score for these terms reaches the threshold, by block-max WAND."""
        found, least = [], self.threshold - 1e-9
        cursors = [[self.postings[n].items[0], 0, self.postings[n]] for n in sorted(numbers)]

        def seek(cursor: list, item: int) -> None:
            cursor[1] = bisect_left(cursor[2].items, item, cursor[1])
            cursor[0] = cursor[2].items[cursor[1]] if cursor[1] < len(cursor[2].items) else len(self.parts)

        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, last = 0.0, -1
            for k, cursor in enumerate(cursors):
                bound += cursor[2].top
                if bound >= least:
                    last = k
                    break
            if last < 0 or cursors[last][0] == len(self.parts):
                break
            pivot = cursors[last][0]
            while last + 1 < len(cursors) and cursors[last + 1][0] == pivot:
                last += 1
            blocks = [(c, bisect_left(c[2].items, pivot, c[1]) // BLOCK) for c in cursors[: last + 1]]
            if sum(c[2].tops[b] for c, b in blocks if b < len(c[2].tops)) >= least:
                if cursors[0][0] == pivot:
                    score = sum(c[2].impacts[c[1]] for c, _ in blocks)
                    if score >= least:
                        found.append((pivot, score))
                    target = pivot + 1
                else:
                    target = pivot
            else:  # no item before the nearest end of these blocks, or the next list, can score enough
                ends = [c[2].items[min((b + 1) * BLOCK, len(c[2].items)) - 1] + 1 for c, b in blocks if b < len(c[2].tops)]
                target = max(pivot + 1, min([*ends, *(c[0] for c in cursors[last + 1 : last + 2])]))
            for cursor, _ in blocks:
                if cursor[0] < target:
                    seek(cursor, target)
            cursors = [c for c in cursors if c[0] < len(self.parts)]
        return found


class TermNumbers(dict):
    """Number of each raw word's term in an index, or -1; remembered for a bounded number of words."""

    def __init__(self, index: ItemIndex) -> None:
        self.index = index

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.index.number.get(NOT_A_WORD.sub("", word.decode().lower()), -1)
        return value


def overlap(part: list[str], passage: list[str], size: int = 3) -> float:
    """Share of a part's word triples (or of its whole wording, if shorter) that the passage holds."""
    size = min(size, len(part))
    if not size:
        return 1.0
    runs = lambda words: {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
    wanted = runs(part)
    return len(wanted & runs(passage)) / len(wanted)


def wording(item: tuple[list[str], list[str]], passage: list[str]) -> tuple[float, float]:
    """How much of an item's question and answer a passage repeats; all or nothing for a short item."""
    question, answer = item
    if len(question) + len(answer) < SHORT:
        return (overlap(question + answer, passage, SHORT),) * 2
    return overlap(question, passage), overlap(answer, passage)


def leaks_in(texts: list[bytes], index: ItemIndex, memo: TermNumbers, min_overlap: float) -> dict[tuple[int, int], tuple[float, float, float]]:
    """Best ``(score, question overlap, answer overlap)`` by text number and item number.

    Passages are twice as long as the longest item and overlap by half, so an
    item lies whole in one of them.
    """
    step = index.longest
    words = [split_words(text) for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    numbers = np.fromiter((memo[w] for text in words for w in text), np.int64, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    first = np.cumsum(sizes // step + 1) - sizes // step - 1  # number of each text's first passage
    at = np.flatnonzero(numbers >= 0)
    at = at[index.rare_ends[numbers[at] + 1] > index.rare_ends[numbers[at]]]
    text_of = np.searchsorted(starts, at, "right") - 1
    inside = (at - starts[text_of]) // step
    window, earlier = first[text_of] + inside, inside > 0
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for passage in index.promising(np.concatenate([window, window[earlier] - 1]), np.concatenate([numbers[at], numbers[at[earlier]]])):
        text = int(np.searchsorted(first, passage, "right")) - 1
        begin = int(passage - first[text]) * step
        raw = words[text][begin : begin + 2 * step]
        held = terms(b" ".join(raw).decode())
        for item, score in index.search({memo[w] for w in raw} - {-1}):
            question, answer = wording(index.parts[item], held)
            if min(question, answer) >= min_overlap:
                best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (min(score, 1.0), question, answer))
    return best


@dataclass
class ItemBlock:
    """An index of some items, their ids, and the overlap that makes a match a leak."""

    index: ItemIndex
    item_ids: list[int]
    min_overlap: float

    def leaks(self, texts: pa.RecordBatch, memo: TermNumbers) -> Iterator[tuple]:
        """``(row, item_id, score, question overlap, answer overlap)``."""
        for start, _, held in text_slices(texts):
            for (text, item), scores in leaks_in(held, self.index, memo, self.min_overlap).items():
                yield start + text, self.item_ids[item], *scores


@F.arrow_udf(T.ArrayType(T.StringType()))
def _terms(texts: pa.Array) -> pa.Array:
    return pa.array([terms(text or "") for text in texts.to_pylist()], pa.list_(pa.string()))


def item_blocks(items: DataFrame, threshold: float, min_overlap: float) -> Iterator[Broadcast[ItemBlock]]:
    """The items' indexes, sent to the tasks in blocks of about ``ITEMS_AT_ONCE``.

    Each block is an index of its own, so what is broadcast stays bounded.  Terms
    are weighed by all items, so a score doesn't depend on the block.
    """
    spark, path = items.sparkSession, new_work_dir(items.sparkSession, "benchmark_terms")
    items.select(F.col("item_id").cast("long"), _terms("question").alias("question"), _terms("answer").alias("answer")).write.parquet(path)
    both = F.concat("question", "answer")
    items = spark.read.schema("item_id long, question array<string>, answer array<string>").parquet(path).where(F.size(both) >= MIN_WORDS)
    number, usual = items.agg(F.count("*"), F.avg(F.size(both))).first()
    holders = items.select(F.explode(F.array_distinct(both)).alias("term")).groupBy("term").count()
    blocks = -(-number // ITEMS_AT_ONCE)
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)) == block)
        rows = some.collect()
        if rows:
            held = holders.join(some.select(F.explode(both).alias("term")), "term", "left_semi").collect()
            known = ItemStatistics(number, usual, {r[0]: r[1] for r in held})
            index = ItemIndex([(r.question, r.answer) for r in rows], threshold, known)
            yield spark.sparkContext.broadcast(ItemBlock(index, [r.item_id for r in rows], min_overlap))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Benchmark items that documents contain: one row per document and item.

    ``items`` has ``item_id``, ``question`` and ``answer``.  Returns
    ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and
    ``answer_overlap``; clean documents are absent.  Items of under
    ``SHORT`` words must be repeated word for word.  Those of one or two words
    can't be told from common phrases and are left out.
    Null texts hold nothing.  Repeated rows are reported each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for shared in item_blocks(items, threshold, min_overlap):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            memo = TermNumbers(shared.value.index)
            for batch in batches:
                rows = [(batch.column("doc_id")[row].as_py(), *leak) for row, *leak in shared.value.leaks(batch, memo)]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                types = [pa.int64(), pa.int64(), *[pa.float64()] * 3]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        found = found.union(texts.mapInArrow(search, FOUND))
    return found


def _clean(text: Column, shared: Broadcast[ItemBlock]) -> Column:
    """Whether a text holds no item of the block."""

    @F.arrow_udf("boolean")
    def clean(column: pa.Array) -> pa.Array:
        kept = np.ones(len(column), bool)
        for row, *_ in shared.value.leaks(pa.record_batch([column], names=["text"]), TermNumbers(shared.value.index)):
            kept[row] = False
        return pa.array(kept)

    return clean(text.cast("binary"))


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """The documents in which :func:`find_leaks` finds no item, unchanged."""
    for shared in item_blocks(items, threshold, min_overlap):
        docs = docs.where(_clean(F.col("text"), shared))
    return docs
