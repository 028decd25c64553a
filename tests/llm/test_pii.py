import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteflow.llm.pii import find_personal_data, identifiers, passes_luhn, plain_identifiers

# All identifiers in this file are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits)
                or kind == "phone" and 10 <= len(digits) <= 15
            ):
                found.append((m.start(), order, (kind, *m.span())))
    return [span for *_, span in sorted(found)]


@settings(max_examples=1500, deadline=None)
@given(st.text("a@.1290 -+(é%_\n", max_size=40))
def test_plain_identifiers_match_the_patterns(text):
    assert plain_identifiers(text) == by_pattern(text)


@pytest.mark.parametrize("text", ["4111 1111 1111 1111 x", "a@b.c%d@e.f@g.h", "1.2.3.4.5.6.7.8 0255.1.1.256", "+1 (017) 555-7713 +44 20"])
def test_typical_matches(text):
    assert plain_identifiers(text) == by_pattern(text) != []


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] mail (dot) example (dot) com"),
        ("email", "jo at mail dot example dot com"),
        ("email", "jo@exаmple.com"),
        ("email", "jo​@exam​ple.com"),
        ("ip", "１０.0.0.１"),
        ("ip", "one nine two dot one six eight dot one dot one"),
        ("card", "four one one one 1111 1111 one one one one"),
        ("phone", "plus one four nine nine five five five six five zero three"),
        ("phone", "+١ ٤٩٩ ٥٥٥ ٦٥٠٣"),
    ],
)
def test_disguises_map_back_to_the_source(kind, disguise):
    text = f"Écrit: {disguise}, fin"
    plain, hidden = identifiers(text)
    assert (kind, text.index(disguise), text.index(disguise) + len(disguise)) in hidden
    assert plain == by_pattern(text)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("phone", "plus 1 499 555 6503"),
        ("ip", "192.168.one.1"),
        ("ip", "one.two.three.four"),
        ("card", "4111 1111 1111 111 one"),
        ("card", "four 111 1111 1111 1111"),
    ],
)
def test_a_disguise_in_plain_ascii_text(kind, disguise):
    text = f"Written: {disguise}, end"
    assert identifiers(text) == ([], [(kind, 9, 9 + len(disguise))])


@pytest.mark.parametrize("text", ["Look at one or two of the ten at noon.", "Meet at example.com on day one.", "Tout est là, à l'été.", "The dot is at the end (at last)."])
def test_clean_prose_has_none(text):
    assert identifiers(text) == ([], [])


def test_documents_with_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, "é a@b.org 1.1.1.1"), (3, "é a@b.org 1.1.1.1"), (4, "9" * 200_000 + "a" * 200_000), (None, "x")]
    got = find_personal_data(documents(rows)).collect()
    assert len(got) == len(rows)
    nothing = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0)
    for r in got:
        listed = "email:2:9,ip:10:17"
        assert tuple(r)[1:] == ((1, 1, 0, 0, hashlib.sha256(listed.encode()).hexdigest(), listed, 0) if r.doc_id == 3 else nothing)
    assert find_personal_data(documents([])).count() == 0
