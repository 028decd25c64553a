import random

from quoteflow.llm import similar_lines
from quoteflow.llm.similar_lines import find_repeated_lines, remove_lines


def shingles(line):
    return {line[k : k + 5] for k in range(len(line) - 4)} or {line}


def test_lines_match_comparing_all_pairs(documents):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioubcdfgst") for _ in range(rng.randint(2, 7)))
    pool = [" ".join(word() for _ in range(rng.choice([1, 3, 12, 40, 80]))) for _ in range(60)]
    pool += [line[:-1] + "#" for line in pool if len(line) > 60] + [f"{line} {word()}" for line in pool if len(line) > 120]
    docs = {k: [f" {rng.choice(pool)}".capitalize() if rng.random() < 0.8 else "" for _ in range(rng.randint(0, 8))] for k in range(60)}
    docs[60], docs[61] = ["漢字漢字の長い行です、これは例" * 3], ["漢字漢字の長い行です、これは例" * 3 + "。"]
    kept, want = [], {}
    component = {}
    lines = sorted({line.strip().lower() for ls in docs.values() for line in ls if line.strip()})
    for line in lines:
        near = {component[x] for x in component if 100 * len(shingles(x) & shingles(line)) >= 80 * len(shingles(x) | shingles(line))}
        component = {x: line if c in near else c for x, c in component.items()} | {line: line}
    for doc, ls in docs.items():
        want[doc] = []
        for k, line in enumerate(ls):
            if line.strip():
                group = component[line.strip().lower()]
                want[doc] += [k] * (group in kept)
                kept.append(group)
    table = documents([(k, "\n".join(ls)) for k, ls in docs.items()])
    found = find_repeated_lines(table)
    got = {r.doc_id: r for r in found.collect()}
    assert {k: r.repeated for k, r in got.items()} == want
    assert all(r.n_repeated == len(r.repeated) and r.n_lines == sum(bool(x.strip()) for x in docs[k]) for k, r in got.items())
    texts = {r.doc_id: r.text for r in remove_lines(table, found).collect()}
    assert texts == {k: "\n".join(line for n, line in enumerate(ls) if n not in want[k]) for k, ls in docs.items()}


def test_pairs_among_many_lines_that_begin_alike(documents):
    rng = random.Random(5)
    urls = [f"https://{''.join(rng.choices('abcdefghijklmnopqrstuvwxyz', k=70))}" for _ in range(500)]
    found = find_repeated_lines(documents(enumerate([*urls, *(f"{url}/2" for url in urls)])))
    assert {r.doc_id for r in found.where("n_repeated > 0").collect()} == set(range(500, 1000))


def test_chains_within_one_bucket(documents, monkeypatch):
    monkeypatch.setattr(similar_lines, "BLOCK", 7)
    rng = random.Random(6)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400))
    chain = [text[k : k + 300] for k in range(0, 100, 4)]  # the ends share half of their shingles
    found = find_repeated_lines(documents(enumerate(chain)))
    assert {r.doc_id for r in found.where("n_repeated > 0").collect()} == set(range(1, len(chain)))


def test_few_pairs_of_loose_copies_are_compared_in_full(documents, monkeypatch):
    compared, links = [], similar_lines._links
    monkeypatch.setattr(similar_lines, "_links", lambda pairs, texts: compared.append(pairs.count()) or links(pairs, texts))
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = "".join(rng.choices(letters, k=400))
    copies = []
    for _ in range(300):  # two of them share about half of their shingles
        copy = list(text)
        for place in rng.sample(range(400), 14):
            copy[place] = rng.choice(letters).upper() + "-"
        copies.append("".join(copy))
    found = find_repeated_lines(documents(enumerate(copies)))
    assert found.where("n_repeated > 0").count() == 0
    assert sum(compared) < 10 * len(copies)


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "The same line"), (5, "x\nThe same line\nThe same line"), (None, "the SAME line ")]
    got = {r.doc_id: tuple(r)[1:] for r in find_repeated_lines(documents(rows)).collect()}
    assert got == {1: (0, 0, []), 2: (0, 0, []), 3: (0, 0, []), 4: (1, 1, [0]), 5: (3, 2, [1, 2]), None: (1, 0, [])}
    assert find_repeated_lines(documents([])).count() == 0
