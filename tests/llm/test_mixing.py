import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quoteflow.llm.mixing import mix_sources


def fill(sizes, weights, total, epochs):
    """Clamp and reshare until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    clamped = {}
    while True:
        free = [s for s in names if s not in clamped]
        left = total - sum(clamped.values())
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: epochs * sizes[s] for s in free if target[s] > epochs * sizes[s]}
        if not over:
            return {**clamped, **target}
        clamped |= over


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = []
    for k in range(3000):
        source = rng.choice(["b", "b", "b", "é", "a", "Z", None, "tiny" if k % 40 == 0 else "b"])
        out.append((k, "w " * min(int(rng.paretovariate(0.9) * 8), 3000), None, source))
    return [*out, (3000, None, None, "none"), (3001, "", None, "none"), (3002, " \t", None, "a")]


def test_targets_match_repeated_clamping(documents, rows):
    got = mix_sources(documents(rows)).collect()
    source = {r[0]: r[3] for r in rows}
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    want = fill(sizes, (5, 2, 1), 1.5 * sum(sizes.values()), 2)
    taken = defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.taken
    for name, words in taken.items():
        assert words == pytest.approx(want[name], rel=0.03, abs=30)


def test_small_sources_of_long_texts_meet_their_targets(documents):
    rng = random.Random(4)
    rows = [(k, "w " * int(rng.lognormvariate(5, 1)), None, f"s{k % 12:02}") for k in range(12 * 40)]
    got = mix_sources(documents(rows)).collect()
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.doc_id % 12] += r.taken
        target[r.doc_id % 12] = r.target
    assert dict(taken) == pytest.approx(target, rel=0.03)


def test_reruns_agree_whatever_the_layout(documents, rows):
    docs = documents(rows)
    first = mix_sources(docs).orderBy("doc_id").collect()
    again = mix_sources(docs.repartition(7).orderBy(F.rand())).orderBy("doc_id").collect()
    assert first == again
    assert first != mix_sources(docs, seed=18).orderBy("doc_id").collect()


def test_empty_and_wordless_tables(documents):
    assert mix_sources(documents([])).count() == 0
    got = mix_sources(documents([(1, None), (1, None), (2, "")])).collect()
    assert [(r.size, r.taken, r.target) for r in got] == [(0, 0, 0.0)] * 3
