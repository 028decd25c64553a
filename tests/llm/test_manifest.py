import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from quoteflow.llm.manifest import address, check_documents, write_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v).encode() for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)]
    return hashlib.sha256(b"".join(b"-" if v is None else b"%d:%b" % (len(v), v) for v in values)).hexdigest()


def climb(nodes):
    """The root over some nodes, and the siblings of each on its way there."""
    ways = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for first in below[k]:
                    ways[first] += [nodes[j] for j in run if j != k]
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return (nodes or [None])[0], ways


def plain(rows):
    """(leaf, subroot, root, siblings) for every row, by climbing the whole trees."""
    sources = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))):
        sources.setdefault(row.source, []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r) for r in sources[s]]) for s in order}
    root, tops = climb([trees[s][0] for s in order])
    return root, [
        (r.doc_id, leaf(r), trees[s][0], sha("".join(way + top)))
        for s, top in zip(order, tops, strict=True) for r, way in zip(sources[s], trees[s][1], strict=True)
    ]


def check(spark, docs, received, path):
    write_manifest(docs, path)
    siblings = F.transform("proof", lambda s: F.lower(F.hex(F.concat(s["before"], s["after"]))))
    return check_documents(spark, path, received).withColumn("siblings", F.sha2(F.array_join(siblings, ""), 256)).collect()


def key(row):
    return tuple((v is not None, v) for v in row)


def test_a_subtree_has_a_place_for_every_node():
    for levels in range(1, 5):
        places = np.concatenate([address(k, np.arange(16 ** (levels - 1 - k)), levels) for k in range(levels)])
        assert sorted(places) == list(range(len(places)))
    assert list(address(3, np.arange(1), 4)) == [0]  # the root comes first, then its children
    assert list(address(2, np.arange(16), 4)) == list(range(1, 17))
    assert address(1, np.array([1]), 4)[0] == 17 + 17  # then each lower subtree on its own


def test_roots_and_siblings_match_climbing_whole_trees(spark, documents, tmp_path):
    rng = random.Random(3)
    sizes = {"large": 5_000, "b": 17, "é": 16, "": 2, None: 1, "one": 1, **{f"s{k}": 1 for k in range(20)}}
    rows = [(rng.randrange(10**9), f"text {k}", None, source) for source, size in sizes.items() for k in range(size)]
    docs = documents(rows).repartition(5)
    root, expected = plain(docs.collect())
    got = check(spark, docs, docs, str(tmp_path / "m"))
    assert {r.root for r in got} == {r.folded_root for r in got} == {root}
    assert sorted((r.doc_id, r.leaf, r.subroot, r.siblings) for r in got) == sorted(expected)
    assert all(r.verified for r in got)


def test_changed_missing_and_repeated_rows(spark, documents, tmp_path):
    rows = [(1, "as it was"), (2, "altered"), (3, "lost"), (4, None), (4, None), (5, "x"), (5, "y"), (None, ""), (6, "long " * 50_000)]
    docs = documents(rows).withColumn("tree", F.lit("other")).withColumn("place", F.lit(1))
    received = documents([(1, "as it was"), (2, "Altered"), (4, None), (5, "y"), (5, "x"), (5, "z"), (None, ""), (6, "long " * 50_000), (9, "unknown")])
    got = check(spark, docs, received, str(tmp_path / "m"))
    assert sorted(((r.doc_id, r.verified) for r in got), key=key) == sorted(
        [(1, True), (2, False), (3, False), (4, True), (4, True), (5, True), (5, True), (None, True), (6, True)], key=key
    )
    assert {r.doc_id for r in got if r.folded_root is None} == {3}
    assert {r.root for r in got} == {plain(docs.collect())[0]}


def test_one_row_is_its_own_root(spark, documents, tmp_path):
    docs = documents([(7, "alone")])
    (row,) = check(spark, docs, docs, str(tmp_path / "m"))
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == [] and row.verified


def test_empty_table(spark, documents, tmp_path):
    assert check(spark, documents([]), documents([(1, "a")]), str(tmp_path / "m")) == []

