"""Personal data in texts, plain or disguised, with exact source positions.

Plain identifiers are found in the text itself.  Disguised ones are found in a
normalised copy: rewriting steps turn look-alike characters, spelled digits and
"at"/"dot" disguises into what they stand for.  Every character of the copy
remembers the source span that it came from, so a match there maps back to the
characters a redaction has to cover.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТХУаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαιονρυ",
        "ABESIJKMHOPCTXYaesijopcyxdqwABEZHIKMNOPTYXaiovpu",
        strict=True,
    )
)
DIGIT_WORDS = {word: str(k) for k, word in enumerate("zero one two three four five six seven eight nine".split())}
DIGIT_WORD = f"(?:{'|'.join(DIGIT_WORDS)})"
#: Digit words in a row, or a single one beside a numeral.
SPELLED = re.compile(rf"{DIGIT_WORD}(?:[ -]+{DIGIT_WORD})+\b|{DIGIT_WORD}(?=[ -][0-9])|(?<=[0-9][ -]){DIGIT_WORD}\b", re.I)
PLUS = re.compile(r"\bplus *(?=[0-9])", re.I)
BRACKETED = re.compile(r" *[\[({<] *(at|dot) *[\])}>] *", re.I)
SPACED_AT = re.compile(r"(?<=[A-Za-z0-9]) +at +(?=[A-Za-z0-9-]+(?: +dot +[A-Za-z0-9-]+)+)", re.I)
SPACED_DOT = re.compile(r"(?<=[A-Za-z0-9]) +dot +(?=[A-Za-z0-9])", re.I)
DOTTED_DIGIT = re.compile(rf"(?<=\.){DIGIT_WORD}\b|\b{DIGIT_WORD}(?=\.)", re.I)
#: Where lower-case text may hold a digit word that belongs to a number.
NUMBER_WORD = re.compile(rf"{DIGIT_WORD}(?:[ -]+{DIGIT_WORD}|[ .-][0-9]|\.{DIGIT_WORD})|[0-9][ .-]{DIGIT_WORD}\b")
INVISIBLE = re.compile("[­​-‍⁠﻿]+")


@lru_cache(maxsize=1)
def _single_characters() -> tuple[dict[int, str], re.Pattern[str]]:
    """Characters that stand for one ASCII character, and a pattern that finds any of them."""
    table = dict(LOOKALIKES)
    table |= {chr(0xFEE0 + k): chr(k) for k in range(0x21, 0x7F)}  # full-width forms
    table |= dict.fromkeys("    ", " ") | dict.fromkeys("‐‑‒–−", "-")
    for point in range(0x80, 0x20000):
        digit = unicodedata.decimal(chr(point), None)
        if digit is not None:
            table[chr(point)] = str(digit)
    return str.maketrans(table), re.compile(f"[{''.join(map(re.escape, sorted(table)))}]")


class Traced:
    """A rewritten text whose characters know the source span that they came from."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, pattern: re.Pattern[str], to: Callable[[re.Match[str]], list[tuple[int, int, str]]]) -> None:
        """Replace parts of each match; ``to`` gives them as (start, end, new text)."""
        texts, starts, ends, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            for begin, end, new in to(match):
                texts += self.text[at:begin], new
                starts += self.starts[at:begin], np.repeat(self.starts[begin], len(new))
                ends += self.ends[at:begin], np.repeat(self.ends[end - 1], len(new))
                at = end
        if at:
            self.text = "".join([*texts, self.text[at:]])
            self.starts = np.concatenate([*starts, self.starts[at:]])
            self.ends = np.concatenate([*ends, self.ends[at:]])


def _spelled_digits(match: re.Match[str]) -> list[tuple[int, int, str]]:
    """One digit for each word; the gap before the next word goes with it."""
    if match.start() and match.string[match.start() - 1].isalpha():
        return []
    words = list(re.finditer(DIGIT_WORD, match[0], re.I))
    ends = [word.start() for word in words[1:]] + [len(match[0])]
    return [(match.start() + w.start(), match.start() + end, DIGIT_WORDS[w[0].lower()]) for w, end in zip(words, ends, strict=True)]


def _all(new: str) -> Callable[[re.Match[str]], list[tuple[int, int, str]]]:
    return lambda match: [(*match.span(), new)]


def normalise(text: str) -> Traced | None:
    """The text without disguises, or None if it has none."""
    table, odd = _single_characters()
    plain = text.translate(table) if not text.isascii() and odd.search(text) else text
    small = plain.lower()
    dotted = " dot " in small or BRACKETED.search(small)
    spelled = NUMBER_WORD.search(small) or "plus" in small and PLUS.search(small)
    if plain is text and not dotted and not spelled and (text.isascii() or not INVISIBLE.search(text)):
        return None
    traced = Traced(plain)
    traced.rewrite(INVISIBLE, _all(""))
    traced.rewrite(SPELLED, _spelled_digits)
    traced.rewrite(PLUS, _all("+"))
    traced.rewrite(BRACKETED, lambda m: [(*m.span(), "@" if m[1].lower() == "at" else ".")])
    traced.rewrite(SPACED_AT, _all("@"))
    traced.rewrite(SPACED_DOT, _all("."))
    traced.rewrite(DOTTED_DIGIT, _spelled_digits)
    return traced


def _emails(text: str) -> Iterator[Span]:
    """The part before each @ is taken backwards, so long words cost one pass."""
    done = 0
    for match in DOMAIN.finditer(text):
        start = at = match.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            yield "email", start, match.end()
            done = match.end()


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its check, by start and kind."""
    found = list(_emails(text)) if "@" in text else []
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in DIGITS.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=_place)


def _place(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def identifiers(text: str) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and those that only show in the normalised text, as source spans.

    A hidden one reaches beyond every plain identifier, so nothing is listed twice.
    """
    plain = plain_identifiers(text)
    traced = normalise(text)
    if traced is None:
        return plain, []
    hidden = []
    for kind, start, end in plain_identifiers(traced.text):
        span = kind, int(traced.starts[start]), int(traced.ends[end - 1])
        if not any(p[1] <= span[1] and span[2] <= p[2] for p in plain):
            hidden.append(span)
    return plain, hidden


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Emails, IP addresses, card numbers and phone numbers in every whole text.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    number of plain identifiers; ``base_sha256`` of their list; ``spans``, the
    list of all identifiers; and ``n_hidden``, how many of these are disguised.
    Lists read ``kind:start:end``, comma-joined, in code points with an
    exclusive end.  A null or empty text has none.  Repeated rows are searched
    each.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in text_slices(batch):
                rows = []
                for text in texts:
                    plain, hidden = identifiers(text.decode())
                    kinds = [span[0] for span in plain]
                    digest = hashlib.sha256(_written(plain).encode()).hexdigest()
                    rows.append((*map(kinds.count, KINDS), digest, _written(sorted(plain + hidden, key=_place)), len(hidden)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), *map(pa.array, zip(*rows, strict=True))],
                    names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_hidden"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        search, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_hidden long"
    )
