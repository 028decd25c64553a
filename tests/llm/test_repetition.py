import random

from quoteflow.llm.repetition import repeated_parts, repetition_rules


def brute(words, least):
    """Covered words and longest repeat, by comparing every two positions."""
    n = len(words)
    covered, longest = set(), 0
    for i in range(n):
        best = 0
        for j in range(n):
            k = 0
            while i != j and i + k < n and j + k < n and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        if best >= least:
            covered.update(range(i, i + best))
            longest = max(longest, best)
    return len(covered), longest


def test_repeats_match_comparing_every_two_positions():
    rng = random.Random(5)
    texts = [[rng.choice([b"a", b"b", b"c"][: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))] for _ in range(60)]
    texts += [[b"x"] * 33, [b"p", b"q"] * 20, [str(k).encode() for k in range(30)] * 2]
    for least in (1, 2, 3, 5, 8):
        covered, longest = repeated_parts(texts, least)
        assert list(zip(covered, longest, strict=True)) == [brute(t, least) for t in texts]


def test_documents_with_odd_rows(documents):
    prose = " ".join(f"w{k}" for k in range(40))
    rows = [
        (1, prose),
        (2, None),
        (3, ""),
        (4, " \n\t "),
        (5, "é#b\né#b\n\n \nx|"),
        (6, " ".join(["one two three four five six"] * 30)),
        (7, prose),
        (7, prose),
        (8, " ".join(f"w{k}" for k in range(1000)) + " " + " ".join(f"w{k}" for k in range(110))),
    ]
    got = {r.doc_id: r for r in repetition_rules(documents(rows)).collect()}
    assert len(got) == 8
    assert got[1][1:] == (40, 110, 0, 0, 0, False, True, 0)
    for empty in (2, 3, 4):
        assert got[empty][1:] == (0, 0, 0, 0, 0, True, False, 0)
    assert got[5][1:6] == (3, 8, 3, 1, 0)
    assert got[6].n_repeat_words == 180 and got[6].base_failed and not got[6].kept
    assert got[8].longest_repeat == 110 and not got[8].base_failed and not got[8].kept


def test_empty_table(documents):
    assert repetition_rules(documents([])).count() == 0
