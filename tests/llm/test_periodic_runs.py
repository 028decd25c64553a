import random

import numpy as np
import pytest

from quoteflow.llm.periodic_runs import PERIODS, SHORTEST, derive, find_periodic_runs, find_runs, runs_of_texts


def brute(words):
    """All runs as (start, length, period), by comparing all words ``q`` apart for every ``q``."""
    found = {}
    for q in range(1, len(words) // PERIODS + 1):
        k = 0
        while k + q < len(words):
            start = k
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            if k - start + q >= max(SHORTEST, PERIODS * q):
                found.setdefault((start, k - start + q), q)
            k += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def odd_texts(rng, count):
    for _ in range(count):
        text = []
        while len(text) < rng.choice([0, 20, 100, 300]):
            part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 15))]
            text += part * rng.choice([1, 1, 2, 3, 5, 30]) + part[: rng.randint(0, len(part))]
            text += [rng.randrange(1000) for _ in range(rng.choice([0, 1, 30]))]
        yield text


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_comparing_all_words(seed):
    rng = random.Random(seed)
    texts = [*odd_texts(rng, 150), [7] * 500, [1, 2] * 200 + [1], list(range(40)) * 2, list(range(40)) * 3, [], [5]]
    texts += [[1, 2, 3] * 8, [1, 2, 3] * 8 + [1, 2, 3] * 8, [1, 2, 3] * 7 + [1, 2]]
    numbers = np.array([w for text in texts for w in text], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    got = runs_of_texts(numbers, np.array([len(t) for t in texts]))
    assert [tuple(r) for r in got] == [(k, *run) for k, text in enumerate(texts) for run in brute(text)]


def test_fibonacci_word():
    a, b = [0], [0, 1]
    while len(b) < 1500:
        a, b = b, b + a
    runs = find_runs(np.array(b), np.full(len(b), len(b)))
    assert sorted((s, e - s, q) for s, e, q in runs) == brute(b) and len(runs) > 10


def test_a_symbol_stands_for_the_same_words_everywhere():
    rng = random.Random(9)
    texts = list(odd_texts(rng, 40))
    words = np.array([w for t in texts for w in t])
    ends = np.repeat(np.cumsum([len(t) for t in texts]), [len(t) for t in texts])
    longest = {}
    for round_ in derive(words, ends):
        meaning = {}
        for symbol, start, middle, end in zip(*round_, strict=True):
            assert start < middle < end <= ends[start]
            assert meaning.setdefault(symbol, (middle - start, tuple(words[start:end]))) == (middle - start, tuple(words[start:end]))
            longest[ends[start]] = max(longest.get(ends[start], 0), end - start)
    assert longest == {end: size for end, size in zip(np.cumsum([len(t) for t in texts]), map(len, texts), strict=True) if size > 1}


def test_documents_with_odd_rows(documents):
    loop = "na  na\nna batman"
    rows = [(1, None), (2, ""), (3, " \n "), (4, f"so {' '.join([loop] * 9)} na end"), (5, "a b c d"), (5, "a b c d"), (None, "ü " * 24), (6, "w " * 200_000)]
    got = {}
    for row in find_periodic_runs(documents(rows)).collect():
        got.setdefault(row.doc_id, []).append(([tuple(r) for r in row.runs], row.collapsed))
    assert got[1] == got[2] == got[3] == [([], "")]
    assert got[4] == [([(1, 37, 4)], "so na na na batman end")]
    assert got[5] == [([], "a b c d")] * 2
    assert got[None] == [([(0, 24, 1)], "ü")]
    assert got[6] == [([(0, 200_000, 1)], "w")]
    assert find_periodic_runs(documents([])).count() == 0
