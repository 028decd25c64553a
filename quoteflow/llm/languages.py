"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over runs of up to four
characters.  The probabilities of all languages lie side by side in one array
per length, ordered by the run's hash, so one binary search scores a character
under every language.  A text gets the language with the lowest cross-entropy
per character.  It is rejected when that is above the language's limit, which
comes from labelled texts that the models didn't learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.words import text_slices
from quoteflow.session import new_work_dir

ORDER = 4
SPACE = 32
UNKNOWN = "und"
LEARNT_DOCS = 1_000
#: One in so many of those documents sets the limits instead of being learnt from.
APART = 5
MOST_EVIDENCE = 40
#: Room for chance in nats: a text of ``n`` letters gets this much over the root of ``n``.
CHANCE = 4.0
#: A limit lies at least so many nats above the median, however alike the texts that set it are.
LEAST_ROOM = 0.5
#: Bijective on 64 bits: runs of four 16-bit characters keep distinct hashes.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter for each code point as 16 bits; a space for all that are not letters."""
    table = np.full(0x110000, SPACE, np.uint16)
    for point in range(0x33480):
        if chr(point).isalpha():
            low = ord(chr(point).lower()[0])
            table[point] = low if low < 0x10000 else 0xE000 + low % 0x1900  # letters past 16 bits share the private area
    return table


def character_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every letter, and the first space after one: its text's number, and the last four characters as 64 bits."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = _letters()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")]
    text_of = np.repeat(np.arange(len(texts)), sizes)
    kept = codes != SPACE
    kept[1:] |= kept[:-1] & (text_of[1:] == text_of[:-1])
    text_of, codes = text_of[kept], codes[kept].astype(np.uint64)
    at = np.arange(len(codes)) + (ORDER - 1) * (text_of + 1)  # every text begins after spaces of its own
    padded = np.full(len(codes) + (ORDER - 1) * (len(texts) + 1), SPACE, np.uint64)
    padded[at] = codes
    runs = codes
    for back in range(1, ORDER):
        runs = runs | (padded[at - back] << np.uint64(16 * back))
    return text_of, runs


def _last(runs: np.ndarray, length: int) -> np.ndarray:
    return runs & np.uint64((1 << 16 * length) - 1)


def _find(keys: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a sorted hash array, and whether each run is there."""
    hashes = runs * SPREAD
    places = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return places, keys[places] == hashes


@dataclass
class LanguageModels:
    """Log-probabilities by run length: hashes in order, and a column for each language."""

    languages: list[str]
    runs: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    limits: np.ndarray | None = None

    @classmethod
    def fit(cls, languages: list[str], language: np.ndarray, runs: np.ndarray, counts: np.ndarray) -> LanguageModels:
        """From the count of each run of four characters in each language (by number)."""
        tables = [(language, runs, counts.astype(float))]
        for length in range(ORDER - 1, 0, -1):  # shorter runs count the distinct characters before them
            seen, firsts = np.unique(np.stack([tables[0][0].astype(np.uint64), _last(tables[0][1], length)]), axis=1, return_counts=True)
            tables.insert(0, (seen[0].astype(np.int64), seen[1], firsts.astype(float)))
        model, n = cls(languages), len(languages)
        lower = None
        for length, (lang, run, count) in enumerate(tables, 1):
            keys, place = np.unique(run * SPREAD, return_inverse=True)
            context_keys, context = np.unique((run >> np.uint64(16)) * SPREAD, return_inverse=True)
            once, twice = (np.bincount(lang[count == k], minlength=n) for k in (1, 2))
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            total, kinds = np.zeros((2, len(context_keys), n))
            np.add.at(total, (context, lang), count)
            np.add.at(kinds, (context, lang), 1)
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            own = np.zeros((len(keys), n))
            own[place, lang] = (count - discount[lang]) / total[context, lang]
            context_of, run_of = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.uint64)
            context_of[place], run_of[place] = context, run
            if lower is None:
                shorter = 1 / (len(keys) + 1)
            else:
                shorter = lower[_find(model.runs[-1][0], _last(run_of, length - 1))[0]]
            lower = own + rest[context_of] * shorter
            model.runs.append((keys, np.log(lower).astype(np.float32)))
            model.contexts.append((context_keys, np.log(rest).astype(np.float32)))
        return model

    def log_probabilities(self, runs: np.ndarray) -> np.ndarray:
        """Of each run's last character after the others, for each language."""
        out = np.zeros((len(runs), len(self.languages)), np.float32)
        left = np.arange(len(runs))
        for length in range(ORDER, 0, -1):
            keys, values = self.runs[length - 1]
            place, found = _find(keys, _last(runs[left], length))
            out[left[found]] += values[place[found]]
            left = left[~found]
            if not len(left):
                return out
            keys, values = self.contexts[length - 1]
            place, found = _find(keys, _last(runs[left], length) >> np.uint64(16))
            out[left[found]] += values[place[found]]
        out[left] -= np.log(len(self.runs[0][0]) + 1)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: its letters, and its cross-entropy under each language."""
        text_of, runs = character_runs(texts)
        size = np.bincount(text_of, minlength=len(texts))
        filled = np.flatnonzero(size)
        sums = np.zeros((len(texts), len(self.languages)))
        if len(filled):
            begins = (np.cumsum(size) - size)[filled]
            sums[filled] = np.add.reduceat(self.log_probabilities(runs), begins, axis=0, dtype=np.float64)
        return size, -sums / np.maximum(size, 1)[:, None]

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text: letters, number of the best language, its share of the belief, and whether it is accepted."""
        size, entropy = self.entropies(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        belief = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(size, MOST_EVIDENCE)[:, None]).sum(axis=1)
        return size, best, belief, (size > 0) & (beyond_chance(lowest, size) <= self.limits[best])


def beyond_chance(entropy: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Cross-entropy less the room that a text of so many letters gets."""
    return entropy - CHANCE / np.sqrt(np.maximum(size, 1))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[str]]]:
    for start, end, texts in text_slices(batch, size=1_000_000):
        yield start, end, [text.decode() for text in texts]


def _as_binary(docs: DataFrame, *others: str | Column) -> DataFrame:
    return docs.select(*others, F.col("text").cast("binary").alias("text"))


def _limits(apart: DataFrame, model: LanguageModels) -> np.ndarray:
    """The cross-entropy up to which each language accepts a text.

    It lies twice as far above the median of the language's own texts as 99 % of
    them do.  Languages without such texts take the highest limit of the others.
    """
    shared = apart.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: k for k, lang in enumerate(shared.value.languages)}
        for batch in batches:
            for start, end, texts in _texts(batch):
                langs = batch.column("lang").slice(start, end - start).to_pylist()
                size, entropy = shared.value.entropies(texts)
                kept = [k for k, lang in enumerate(langs) if size[k] and lang in number]
                own = entropy[kept, [number[langs[k]] for k in kept]]
                yield pa.RecordBatch.from_arrays([pa.array([langs[k] for k in kept], pa.string()), pa.array(beyond_chance(own, size[kept]))], names=["lang", "entropy"])

    spread = _as_binary(apart, "lang").mapInArrow(measure, "lang string, entropy double").groupBy("lang").agg(F.percentile("entropy", F.array(F.lit(0.5), F.lit(0.99))).alias("at"))
    found = {r.lang: r.at[0] + max(LEAST_ROOM, 2 * (r.at[1] - r.at[0])) for r in spread.collect()}
    return np.array([found.get(lang, max(found.values(), default=np.inf)) for lang in model.languages])


def learn_languages(labelled: DataFrame, max_docs: int = LEARNT_DOCS) -> LanguageModels:
    """Fit the models to about ``max_docs`` documents of each language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null text
    or language teach nothing.  The sample is drawn by a hash of ``doc_id`` and
    counted by Spark; only the counts of distinct runs reach the driver.  One in
    ``APART`` of its documents sets the limits of rejection instead.
    """
    spark, path = labelled.sparkSession, new_work_dir(labelled.sparkSession, "labelled_texts")
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("docs"))  # a row per language, as the models have a column
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("languages")), 11) / F.lit(float(2**53))
    apart = F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(APART)) == 0
    drawn = labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("docs") < max_docs)
    drawn.select("lang", "text", apart.alias("apart")).write.parquet(path)
    drawn = spark.read.schema("lang string, text string, apart boolean").parquet(path)
    sample = drawn.where("not apart")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in _texts(batch):
                text_of, runs = character_runs(texts)
                langs = np.array(batch.column("lang").slice(start, end - start).to_pylist(), object)
                for lang in set(langs):
                    keys, counts = np.unique(runs[langs[text_of] == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], names=["lang", "run", "n"])

    counted = _as_binary(sample, "lang").mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    if not counted.num_rows:
        return LanguageModels([])
    names = counted.column("lang").to_numpy()
    languages = sorted(set(names))
    number = np.searchsorted(np.array(languages, object), names)
    model = LanguageModels.fit(languages, number, counted.column("run").to_numpy().view(np.uint64), counted.column("n").to_numpy())
    model.limits = _limits(drawn.where("apart"), model)
    return model


def language_of(text: Column, model: LanguageModels) -> Column:
    """``lang_pred``, ``score`` and ``accepted`` of a text, as a struct; see :func:`identify_languages`."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def judge(column: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        parts = [[np.zeros(0, object), np.zeros(0), np.zeros(0, bool)]]
        for _, _, texts in _texts(pa.record_batch([column], names=["text"])):
            best, belief, known, accepted = (np.zeros(len(texts), kind) for kind in (int, float, bool, bool))
            if model.languages:
                size, best, belief, accepted = model.judge(texts)
                known = size > 0
            parts.append([names[np.where(known, best, len(names) - 1)], np.where(known, belief, 0.0), accepted])
        lang, score, accepted = map(np.concatenate, zip(*parts, strict=True))
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)], names=["lang_pred", "score", "accepted"])

    return judge(text.cast("binary"))


def identify_languages(docs: DataFrame, model: LanguageModels) -> DataFrame:
    """The language of every document by its text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` (belief in it, 0 to 1) and
    ``accepted``.  A null text, one without a letter, and every text when no
    language was learnt are ``und`` with score 0, and not accepted.  Repeated
    rows are judged each.
    """
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from learning: the checksum of its id falls in the first fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))
