"""One runnable job per corpus operator, each over the tables in a folder.

Every job takes ``(spark, root)`` and reads ``root/<table>.parquet`` whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.backoff import score_documents
from quoteflow.llm.decontaminate import find_leaks, question_and_answer
from quoteflow.llm.hosts import filter_urls
from quoteflow.llm.languages import held_out, identify_languages, learn_languages
from quoteflow.llm.mixing import mix_sources
from quoteflow.llm.pii import find_personal_data
from quoteflow.llm.repetition import repetition_rules
from quoteflow.llm.similar_lines import find_repeated_lines
from quoteflow.llm.similar_texts import group_similar_texts
from quoteflow.llm.token_planes import read_token_digests, tokenizer_file, write_tokens
from quoteflow.session import new_work_dir

#: Verdict and ``host/path`` start of urls decided by hand.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Plain and disguised identifiers in every document."""
    return find_personal_data(_table(spark, root, "documents"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, written as compressed planes and read back."""
    path = new_work_dir(spark, "tokens")
    write_tokens(_table(spark, root, "documents"), path, tokenizer_file())
    return read_token_digests(spark, path)


def backoff_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return score_documents(_table(spark, root, "documents"))


def benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark texts split into question and answer."""
    items = _table(spark, root, "benchmark")
    question, answer = question_and_answer(F.col("text"))
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return find_leaks(_table(spark, root, "documents"), benchmark_items(spark, root))


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return group_similar_texts(_table(spark, root, "documents"))


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on every page's url.

    A page shows the document whose id ends its url's path, and is bad if that
    document is labelled low in quality or toxic.
    """
    pages = _table(spark, root, "pages").select("page_id", "url")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    labels = _table(spark, root, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    shown = F.regexp_extract("url", r"^[^?#]*/([0-9]{1,18})(?:/|\.html)?(?:[?#]|$)", 1)
    outcomes = pages.select("page_id", shown.try_cast("long").alias("doc_id"))
    return filter_urls(pages, outcomes.join(labels, "doc_id").groupBy("page_id").agg(F.max("bad").alias("bad")), URL_RULES)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of all sources takes each document."""
    return mix_sources(_table(spark, root, "documents"))


def repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and a verdict for every document."""
    return repetition_rules(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of each document that repeat another line of the corpus."""
    return find_repeated_lines(_table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of the documents is never learnt from."""
    docs = _table(spark, root, "documents")
    apart = held_out(F.col("doc_id"))
    found = identify_languages(docs, learn_languages(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "accepted")
