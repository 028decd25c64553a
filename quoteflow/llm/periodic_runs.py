"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends, and that holds the period at least
three times.

The search works on a grammar.  Re-Pair replaces a pair of neighbouring symbols
that occurs again with a new symbol, until none does, and the rest is paired up
to one symbol per text.  Every run crosses the boundary between the two halves
of some symbol, and equal symbols stand for equal words.  So each symbol's
boundary is searched once, and what it finds is translated to all places that
the symbol was derived from.  A symbol inside a long run sees only a part of it;
the intervals that lie in a larger one with the same period are merged into it.

Words of a long enough run always belong to passages of ``PASSAGE`` words that
the text holds again.  Only such stretches are put into a grammar; for most
texts there are none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.words import WordHashes, shingle_hashes, text_slices

PERIODS = 3
SHORTEST = 24
#: At most SHORTEST - 2 * (SHORTEST // PERIODS), so that each passage of a run occurs in it again.
PASSAGE = 8
#: Tests of a boundary with a period that are held at once.
TESTS_AT_ONCE = 2_000_000

#: Two moduli and bases of the hashes that compare stretches of words.
HASHES = ((2_147_483_647, 1_000_003), (2_147_483_629, 998_244_353))


class Stretches:
    """Word numbers whose stretches can be compared in one step, whatever their length."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.sums, self.powers = [], []
        for prime, base in HASHES:
            powers = np.ones(1, np.uint64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)])
            terms = (words.astype(np.uint64) + np.uint64(1)) * powers[: len(words)] % np.uint64(prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(prime)]))
            self.powers.append(powers)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches of ``length`` words from ``a`` and from ``b`` (further on) are equal."""
        same = np.ones(len(a), bool)
        for (prime, _), sums, powers in zip(HASHES, self.sums, self.powers, strict=True):
            p = np.uint64(prime)
            one, other = sums[a + length] + p - sums[a], sums[b + length] + p - sums[b]
            same &= one % p * powers[b - a] % p == other % p
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """For how many words, ``most`` at most, the text goes on alike from ``a`` and ``b``, or ``back`` from before them."""
        found = np.zeros(len(a), np.int64)
        for k in reversed(range(int(most.max(initial=0)).bit_length())):
            step = 1 << k
            fits = np.flatnonzero(found + step <= most)
            shift = -found[fits] - step if back else found[fits]
            found[fits[self.equal(a[fits] + shift, b[fits] + shift, step)]] += step
        return found


def derive(words: np.ndarray, text_end: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The symbols of a grammar for several texts, in rounds.

    ``words`` holds the texts' word numbers one after another and ``text_end``
    where the text of each position ends.  Yields, for the pairs replaced in a
    round, ``symbol`` (numbered from 0 in the round), ``start``, ``middle`` and
    ``end``, once for every place.

    A round replaces all pairs that occur more often, by powers of two, than
    those that overlap them; a hash decides between equals, so that long
    repeated passages take few rounds.
    """
    symbol, start = words.astype(np.int64), np.arange(len(words))
    symbols = int(symbol.max(initial=0)) + 1
    while True:
        end = np.append(start[1:], len(words))
        pair = np.flatnonzero(text_end[start[:-1]] == text_end[start[1:]])
        if not len(pair):
            return
        kinds, kind, times = np.unique(symbol[pair] * symbols + symbol[pair + 1], return_inverse=True, return_counts=True)
        often = np.frexp(times)[1].astype(np.uint64)
        if (times > 1).any():
            often[times == 1] = 0
        mixed = kinds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        rank = (often << np.uint64(57)) | ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(7))
        weight = np.zeros(len(symbol) + 1, np.uint64)
        weight[pair + 1] = np.where(often > 0, rank, 0)[kind]
        here = weight[1:]
        taken = np.flatnonzero((here > 0) & (here >= weight[:-1]) & (here >= np.append(weight[2:], np.uint64(0))))
        # In a row of equal words, pairs overlap themselves: take every other one.
        apart = np.append(True, np.diff(taken) > 1)
        taken = taken[(np.arange(len(taken)) - np.maximum.accumulate(np.where(apart, np.arange(len(taken)), 0))) % 2 == 0]
        _, made = np.unique(symbol[taken] * symbols + symbol[taken + 1], return_inverse=True)
        yield made, start[taken], start[taken + 1], end[taken + 1]
        symbol[taken] = symbols + made
        symbols += int(made.max()) + 1
        left = np.ones(len(symbol), bool)
        left[taken + 1] = False
        symbol, start = symbol[left], start[left]


def _across(text: Stretches, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs inside ``start:end`` that cross ``middle``: number of the interval, start, end and period."""
    periods = (end - start) // PERIODS
    which = np.repeat(np.arange(len(start)), periods)
    period = np.arange(len(which)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    low, at, high = start[which], middle[which], end[which]
    found = []
    # One side of the boundary holds a whole period, so the run also compares these two words.
    for first in (at - 1, at - period):
        inside = np.flatnonzero((first >= low) & (first + period < high))
        inside = inside[text.words[first[inside]] == text.words[(first + period)[inside]]]
        a, q = first[inside], period[inside]
        begin = a - text.common(a, a + q, a - low[inside], back=True)
        stop = a + q + text.common(a, a + q, high[inside] - a - q)
        long = stop - begin >= np.maximum(SHORTEST, PERIODS * q)
        found.append(np.stack([which[inside], begin, stop, q])[:, long])
    return tuple(_smallest_periods(np.concatenate(found, axis=1)))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of the runs (number, start, end, period) that differ in period alone the one with the smallest."""
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:3, 1:] != runs[:3, :-1]).any(axis=0)
    return runs[:, new]


def find_runs(words: np.ndarray, text_end: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows ``start, end, period``, sorted by start and period."""
    text, found = Stretches(words), [np.zeros((3, 0), np.int64)]
    for symbol, start, middle, end in derive(words, text_end):
        long = end - start >= SHORTEST
        symbol, start, middle, end = symbol[long], start[long], middle[long], end[long]
        if not len(symbol):
            continue
        order = np.argsort(symbol, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(symbol[order]) > 0))
        places = np.diff(np.append(first, len(order)))
        shown = order[first]  # one place of each symbol
        tests = np.cumsum((end - start)[shown] // PERIODS)
        for part in np.split(np.arange(len(shown)), np.flatnonzero(np.diff(tests // TESTS_AT_ONCE)) + 1):
            which, begin, stop, period = _across(text, start[shown[part]], middle[shown[part]], end[shown[part]])
            which = part[which]
            again = np.repeat(np.arange(len(which)), places[which])
            nth = np.arange(len(again)) - np.repeat(np.cumsum(places[which]) - places[which], places[which])
            shift = start[order[first[which[again]] + nth]] - start[shown[which[again]]]
            found.append(np.stack([begin[again] + shift, stop[again] + shift, period[again]]))
    begin, stop, period = np.concatenate(found, axis=1)
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    reach = period * (len(words) + 1) + stop  # ends, apart for each period
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1]) if len(reach) else np.zeros(0, bool)
    runs = np.stack([begin[whole], stop[whole], period[whole]])
    return runs[:, np.lexsort((runs[2], runs[0]))].T


def _repeated_stretches(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches in which every passage occurs again in its text, if long enough for a run."""
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    passages = shingle_hashes(words, PASSAGE)
    n = len(passages)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    passages = passages ^ (text_of[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(passages)
    twin = np.append(passages[order][1:] == passages[order][:-1], False)
    again = np.zeros(n + 2, np.int8)
    again[order[twin | np.append(False, twin[:-1])] + 1] = 1
    again[1:-1][text_of[:n] != text_of[PASSAGE - 1 :]] = 0  # passages over the end of a text
    edges = np.diff(again)
    start, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = stop - start > SHORTEST - PASSAGE
    return start[long], stop[long] + PASSAGE - 1


def runs_of_texts(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of texts given as word hashes one after another: rows ``text, start, length, period``."""
    start, stop = _repeated_stretches(words, sizes)
    length = stop - start
    ends = np.cumsum(length)
    shift = np.repeat(start - ends + length, length)
    _, numbers = np.unique(words[np.arange(len(shift)) + shift], return_inverse=True)
    runs = find_runs(numbers, np.repeat(ends, length))
    begin = runs[:, 0] + shift[runs[:, 0]]
    text_starts = np.cumsum(sizes) - sizes
    text = np.searchsorted(np.cumsum(sizes), begin, side="right")
    found = np.stack([text, begin - text_starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run reduced to its first period."""
    if not len(runs):
        return b" ".join(words)
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, runs[:, 1] + runs[:, 3], 1)
    np.add.at(gone, runs[:, 1] + runs[:, 2], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(gone[:-1]) == 0)])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, and its text without their repetitions.

    Returns ``doc_id``, ``runs`` (``start`` and ``length`` in words from 0, and
    ``period``, sorted by start and period) and ``collapsed``: the words, joined
    by one space, that no run contains after its first period.  A null or
    blank text has no runs and an empty ``collapsed``.  Repeated rows are
    searched each on their own; other columns are ignored.
    """
    fields = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for first, end, texts in text_slices(batch):
                split = [text.split() for text in texts]
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                runs = runs_of_texts(hashes.of([word for words in split for word in words]), sizes)
                bounds = np.searchsorted(runs[:, 0], np.arange(len(split) + 1))
                collapsed = [collapse(words, runs[a:b]) for words, a, b in zip(split, bounds[:-1], bounds[1:], strict=True)]
                held = pa.StructArray.from_arrays([pa.array(runs[:, k + 1]) for k in range(3)], fields=[pa.field(*f) for f in fields])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), held),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
