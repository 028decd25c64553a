"""Quality rules on repetition inside a text, from its suffix array over words.

The suffix array brings equal beginnings together; the longest common prefix
of neighbours gives, for every position, the longest passage starting there
that occurs elsewhere in the same text.  The union of those passages is the
repeated part.  Texts are judged by the share of words in it and by the
longest single repeat.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.words import text_slices

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _starts(sorted_keys: list[np.ndarray]) -> np.ndarray:
    """For each place in sorted order, the first place with the same keys."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = False
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def longest_repeats(words: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """For each position, the length of the longest passage starting there that its text holds twice.

    ``words`` are word numbers of several texts one after another and ``ends``
    the end of the text each position belongs to.  Lengths under ``least``
    words are 0.  Suffixes are ranked by prefix doubling; after the first
    rounds only those that still tie are sorted again.
    """
    n = len(words)
    repeats = np.zeros(n, np.int64)
    if n == 0:
        return repeats
    places = np.arange(n)
    open_ = places  # suffixes that still tie with another one
    rank = np.zeros(n, np.int64)
    keys = [words, ends]
    levels: list[np.ndarray] = []
    width = 1
    while True:
        order = np.lexsort(keys)
        ordered = [key[order] for key in keys]
        first = _starts(ordered)
        group = _starts(ordered[-1:])
        refined = first - group + (ordered[-1] if levels else group)
        rank = rank.copy()
        rank[open_[order]] = refined
        levels.append(rank)
        tied = np.zeros(len(order), bool)
        tied[1:] = first[1:] == first[:-1]
        tied[:-1] |= tied[1:]
        if width <= least:
            candidates = np.sort(open_[order[tied]])
        open_ = np.sort(open_[order[tied]])
        if not len(open_):
            break
        following = open_ + width
        inside = following < ends[open_]
        after = np.where(inside, rank[np.minimum(following, n - 1)] + 1, 0)
        keys = [after, rank[open_]]
        width *= 2
    if not len(candidates):
        return repeats
    suffixes = candidates[np.argsort(rank[candidates], kind="stable")]
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = (left < ends[suffixes[:-1]]) & (right < ends[suffixes[1:]])
        held = levels[level]
        equal = inside & (held[np.minimum(left, n - 1)] == held[np.minimum(right, n - 1)])
        step = equal * (1 << level)
        common += step
        left += step
        right += step
    repeats[suffixes[:-1]] = common
    repeats[suffixes[1:]] = np.maximum(repeats[suffixes[1:]], common)
    repeats[repeats < least] = 0
    return repeats


def repeated_parts(texts: list[list[bytes]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the number of words inside repeats of ``least`` words or more, and the longest repeat."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    total = int(sizes.sum())
    words = np.fromiter((numbers[word] for text in texts for word in text), np.int64, total)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    ends = np.repeat(np.cumsum(sizes), sizes)
    repeats = longest_repeats(words, ends, least)
    at = np.flatnonzero(repeats)
    edges = np.bincount(at, minlength=total + 1) - np.bincount(at + repeats[at], minlength=total + 1)
    covered = np.cumsum(edges)[:total] > 0
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text_of[at], repeats[at])
    return np.bincount(text_of[covered], minlength=len(texts)), longest


def _measures(text: bytes, words: list[bytes]) -> tuple[int, int, int]:
    """Code points in words, symbols, and lines equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(b"".join(words).decode()),
        sum(text.count(SYMBOLS[k : k + 1]) for k in range(len(SYMBOLS))),
        len(lines) - len(set(lines)),
    )


def repetition_rules(
    docs: DataFrame,
    window: int = 5,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    max_longest_repeat: int = 100,
) -> DataFrame:
    """Repetition measures and a verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words inside passages of ``window`` words or
    more that the text holds twice), ``base_failed`` (too few words, or too
    large a repeated part), ``kept`` and ``longest_repeat`` in words.

    A null or empty text has no words and fails.  Repeated rows are judged
    each on their own; other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in text_slices(batch):
                words = [text.split() for text in texts]
                repeated, longest = repeated_parts(words, window)
                n_words = np.fromiter(map(len, words), np.int64, len(words))
                measured = np.array([_measures(*pair) for pair in zip(texts, words, strict=True)], np.int64)
                failed = (n_words < min_words) | (100 * repeated > max_repeated_percent * n_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, end - start),
                        *map(pa.array, (n_words, *measured.T, repeated, failed, ~failed & (longest <= max_longest_repeat), longest)),
                    ],
                    names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean, longest_repeat long",
    )
