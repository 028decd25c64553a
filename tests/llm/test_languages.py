import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm.languages import LanguageModels, character_runs, held_out, identify_languages, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "re", "tu"], "bb": ["sch", "ein", "ung", "ver", "ich"], "cc": ["ción", "que", "ado", "es", "la"]}


def prose(lang, n, rng):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(documents):
    rng = random.Random(2)
    rows = [(k, prose(lang, 60, rng), lang, None) for k, lang in enumerate(["aa", "bb", "cc"] * 40)]
    return learn_languages(documents([*rows, (900, None, "aa", None), (901, "x y z", None, None)]))


def test_probabilities_sum_to_one_over_the_characters(model):
    characters = [int(k) for k in (model.runs[0][0] * np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64)))]
    for context in ("   ", " ka", "ein", "xyz", "ció"):
        history = sum(ord(c) << 16 * (3 - k) for k, c in enumerate(context))
        runs = np.array([history | c for c in characters], np.uint64)
        total = np.exp(model.log_probabilities(runs).astype(float)).sum(axis=0)
        unseen = np.exp(model.log_probabilities(np.array([history | 0x4E00], np.uint64)).astype(float))[0]
        assert total + unseen == pytest.approx(np.ones(3), abs=1e-4)


def test_a_text_does_not_depend_on_its_neighbours():
    texts = ["Ab, c!", "", "  ..", "d", "éÉ 9 x "]
    text_of, runs = character_runs(texts)
    for k, text in enumerate(texts):
        assert (runs[text_of == k] == character_runs([text])[1]).all()
    assert (text_of == 0).sum() == 5 and (text_of == 2).sum() == 0


def test_languages_and_rejection(documents, model):
    rng = random.Random(9)
    rows = [(k, prose(lang, rng.randint(3, 80), rng), None, None) for k, lang in enumerate(["aa", "bb", "cc"] * 30)]
    noise = "".join(chr(rng.randint(97, 122)) for _ in range(400))
    odd = [(500, None), (501, ""), (502, "12 $%"), (503, noise), (504, "漢字" * 100)]
    got = {r.doc_id: r for r in identify_languages(documents([*rows, *odd]), model).collect()}
    assert all(got[k].lang_pred == ["aa", "bb", "cc"][k % 3] and got[k].accepted for k in range(90))
    assert all(0 < r.score <= 1 for k, r in got.items() if k not in (500, 501, 502))
    assert [tuple(got[k])[1:] for k in (500, 501, 502)] == [("und", 0.0, False)] * 3
    assert not got[503].accepted and not got[504].accepted


def test_nothing_learnt_and_no_documents(documents, model):
    assert learn_languages(documents([])).languages == []
    assert identify_languages(documents([(1, "some text")]), LanguageModels([])).first().lang_pred == "und"
    assert identify_languages(documents([]), model).count() == 0


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    apart = held_out(F.col("doc_id"))
    model = learn_languages(docs.where(~apart), 150)
    rows = identify_languages(docs.where(apart), model).join(docs, "doc_id").select("lang", "lang_pred", "accepted").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert sum(r.accepted for r in rows) >= 0.99 * len(rows)


def test_texts_of_a_language_not_learnt_are_rejected(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("lang is not null")
    apart = held_out(F.col("doc_id"))
    for lang in ("fr", "en"):
        model = learn_languages(docs.where(~apart & (F.col("lang") != lang)))
        assert lang not in model.languages
        rows = identify_languages(docs.where(apart), model).join(docs, "doc_id").select("lang", "accepted").collect()
        strange = [r.accepted for r in rows if r.lang == lang]
        known = [r.accepted for r in rows if r.lang != lang]
        assert sum(strange) <= 0.2 * len(strange) and sum(known) >= 0.97 * len(known)


def test_probabilities_equal_plain_kneser_ney():
    rng = random.Random(4)
    texts = {lang: [prose(lang, 30, rng) for _ in range(5)] for lang in SYLLABLES}
    counts = {lang: Counter() for lang in texts}
    for lang, some in texts.items():
        for text in some:
            padded = "   " + text
            counts[lang].update(padded[k : k + 4] for k in range(len(text)))
    number = lambda run: sum(ord(c) << 16 * k for k, c in enumerate(reversed(run)))
    rows = [(k, number(run), n) for k, lang in enumerate(texts) for run, n in counts[lang].items()]
    lang, runs, n = (np.array(c) for c in zip(*rows, strict=True))
    model = LanguageModels.fit(list(texts), lang, runs.astype(np.uint64), n)
    alphabet = {run[-1] for table in counts.values() for run in table}

    def probability(table, run):
        if not run:
            return 1 / (len(alphabet) + 1)
        lower = Counter(r[1:] for r in table)
        once, twice = (sum(c == k for c in table.values()) for k in (1, 2))
        discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
        after = [c for r, c in table.items() if r[:-1] == run[:-1]]
        shorter = probability(lower, run[1:])
        if not after:
            return shorter
        return (max(table[run] - discount, 0) + discount * len(after) * shorter) / sum(after)

    asked = ["   k", "kalo", "ein ", "sche", "ungq", "zzzz", "ción", " de ", "lolo", "a ei"]
    got = model.log_probabilities(np.array([number(run) for run in asked], np.uint64))
    want = [[math.log(probability(counts[lang], run)) for lang in texts] for run in asked]
    assert got == pytest.approx(np.array(want), abs=1e-4)
