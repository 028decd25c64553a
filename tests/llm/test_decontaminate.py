import random

import numpy as np
import pytest

from quoteflow.llm import decontaminate
from quoteflow.llm.decontaminate import ItemIndex, find_leaks, question_and_answer, terms, without_leaks

rng = random.Random(6)


def phrase(n):
    return [rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(n)]


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.6])
def test_search_finds_all_above_the_threshold(threshold):
    items = [(phrase(rng.randint(5, 40)), phrase(rng.randint(0, 10))) for _ in range(400)]
    index = ItemIndex(items, threshold)
    hits = 0
    for k in range(150):
        words = phrase(60) + (items[k][0][: rng.randint(0, 40)] if k % 2 else [])
        numbers = {index.number[w] for w in words if w in index.number}
        scores = dict.fromkeys(range(len(items)), 0.0)
        for n in numbers:
            for item, impact in zip(index.postings[n].items, index.postings[n].impacts, strict=True):
                scores[item] += impact
        want = {item for item, score in scores.items() if score >= threshold}
        assert {item for item, _ in index.search(numbers)} == want
        passed = index.promising(np.zeros(len(numbers), np.int64), np.array(sorted(numbers), np.int64))
        assert len(passed) or not want
        hits += len(want)
    assert hits


@pytest.fixture(scope="module")
def items(spark):
    rows = [(k, " ".join(phrase(20)).capitalize() + "? " + " ".join(phrase(6)) + ".") for k in range(60)]
    rows += [(60, None), (61, ""), (62, "The of."), (0, rows[0][1])]
    return rows, spark.createDataFrame(rows, "item_id long, text string")


def test_leaks_are_found_and_clean_texts_left_alone(documents, items):
    rows, table = items
    question, answer = question_and_answer(table.text)
    table = table.select("item_id", question.alias("question"), answer.alias("answer"))
    docs, want = [(1000, None), (1001, ""), (1002, "the of")], set()
    for k in range(60):
        text = phrase(rng.choice([0, 5, 300, 2000]))
        if k % 3 == 0:
            leak = rows[k][1].upper() if k % 2 else rows[k][1].replace(" ", "\n", 3)
            at = rng.randint(0, len(text))
            text[at:at] = [leak]
            want.add((k, k))
        elif k % 3 == 1:
            text += rows[k][1].split("?")[0].split()[:9]  # under half of an item
        docs.append((k, " ".join(text)))
    got = find_leaks(documents(docs), table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(r.score > 0.9 and r.question_overlap == r.answer_overlap == 1 for r in got)
    clean = {r.doc_id for r in without_leaks(documents(docs), table).collect()}
    assert clean == {d[0] for d in docs} - {doc for doc, _ in want}
    assert find_leaks(documents([]), table).count() == 0
    assert find_leaks(documents(docs), table.limit(0)).count() == 0


def test_items_split_before_their_answer(spark):
    texts = ["A b? Yes.", "A b. C d. E f.", "one line\ntwo", "plain words", "", None, "Q? A? "]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [tuple(r) for r in table.select(*question_and_answer(table.text)).collect()]
    assert got == [("A b?", " Yes."), ("A b. C d.", " E f."), ("one line\n", "two"), ("plain words", ""), ("", ""), (None, ""), ("Q? A?", " ")]


def test_short_items_and_scripts_without_spaces(spark, documents):
    items = [(1, "Who painted the blue door", "Ana"), (2, "日本で一番高い山は何ですか？", "富士山です。"), (3, "แม่น้ำที่ยาวที่สุดในโลกคืออะไร", "แม่น้ำไนล์")]
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    docs = [
        (1, "so, who painted the BLUE door? Ana! and more"),
        (2, "Ana painted the door. Who, the blue one?"),
        (3, "昨日のクイズ:日本で一番高い山は何ですか？富士山です。簡単でした。"),
        (4, "昨日は山に行きました。とても高い所で、何も見えませんでした。"),
        (5, "ถาม " + items[2][1] + " " + items[2][2] + " ครับ"),
    ]
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(docs), table).collect()} == {(1, 1), (3, 2), (5, 3)}
    assert terms("GPT4は、新しいmodel!") == ["gpt4", "は", "新", "し", "い", "model"]


def test_scores_do_not_depend_on_how_items_are_dealt_into_blocks(spark, documents, items, monkeypatch):
    rows, table = items
    table = table.select("item_id", table.text.alias("question")).selectExpr("*", "'' AS answer")
    docs = documents([(k, " ".join((rows[k][1] + " ").split()[: 20 + k % 7])) for k in range(40)])
    found = lambda: sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in find_leaks(docs, table).collect())
    whole = found()
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", 25)
    assert len(whole) >= 40 and found() == whole
