import math
import random
from collections import Counter

import pytest

from quoteflow.llm import backoff


def brute(docs, order):
    """Scores from plain counters of all other documents."""
    words = [(text or "").lower().split() for text in docs]
    grams = lambda ws: Counter(tuple(ws[k : k + n]) for n in range(1, order + 1) for k in range(len(ws) - n + 1))
    every = sum((grams(ws) for ws in words), Counter())
    for ws in words:
        rest, total = every - grams(ws), max(1, sum(map(len, words)) - len(ws))
        score, matched = 0.0, 0
        for k in range(len(ws)):
            most = min(k + 1, order)
            for n in range(most, 0, -1):
                gram = tuple(ws[k - n + 1 : k + 1])
                if rest[gram]:
                    score += math.log(rest[gram] / (rest[gram[:-1]] if n > 1 else total)) + (most - n) * math.log(0.4)
                    matched += n == order
                    break
            else:
                score += most * math.log(0.4) - math.log(total)
        yield len(ws), score, matched


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counters(documents, monkeypatch, order):
    monkeypatch.setattr(backoff, "SLICE_WORDS", 300)
    monkeypatch.setattr(backoff, "PART_WORDS", 200)
    rng = random.Random(order)
    texts = [" ".join(f"W{int(rng.paretovariate(0.8)) % 50}" for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " \n", "only", texts[0], texts[0].lower()]
    got = {r.doc_id: r for r in backoff.score_documents(documents(enumerate(texts)), order).collect()}
    assert len(got) == len(texts)
    for k, (n, score, matched) in enumerate(brute(texts, order)):
        assert (got[k].n_words, got[k].matched) == (n, matched)
        assert got[k].log_score == pytest.approx(score)
        assert got[k].mean_log_score == (pytest.approx(score / n) if n else None)


def test_odd_tables(documents):
    assert backoff.score_documents(documents([])).count() == 0
    empty = backoff.score_documents(documents([(1, None), (None, "")])).collect()
    assert {tuple(r) for r in empty} == {(1, 0, 0.0, None, 0), (None, 0, 0.0, None, 0)}
    same = backoff.score_documents(documents([(1, "a b c"), (1, "a b c"), (None, "a b c")])).collect()
    assert [r.matched for r in same] == [1, 1, 1]
