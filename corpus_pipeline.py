"""Turns raw documents into token files for training, in five stages.

Each stage works on all documents that the one before kept.  All but the last
return documents with their columns unchanged; the last writes the token files
and returns what they hold for each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import jobs
from quoteflow.llm.decontaminate import without_leaks
from quoteflow.llm.languages import language_of, learn_languages
from quoteflow.llm.mixing import mix_sources
from quoteflow.llm.similar_texts import group_similar_texts
from quoteflow.llm.token_planes import read_token_digests, tokenizer_file, write_tokens
from quoteflow.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in none of the languages named in ``lang``."""
    return docs.where(language_of(F.col("text"), learn_languages(docs)).accepted)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-equal ones."""
    others = group_similar_texts(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return without_leaks(docs, jobs.benchmark_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target sizes."""
    taken = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    return (
        docs.select(F.struct("*").alias("row"))  # so that no column of the documents meets the mix's own
        .join(taken, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the documents' tokens and returns what the files hold."""
    path = new_work_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer_file())
    return read_token_digests(spark, path)


STAGES = [
    ("known languages", keep_known_languages),
    ("one of similar documents", keep_one_of_similar),
    ("no benchmark leaks", drop_benchmark_leaks),
    ("mix of sources", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read by the next."""
    path = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, sf_dir)
        made.write.parquet(f"{path}/{number}")
        docs = spark.read.schema(made.schema).parquet(f"{path}/{number}")
    return docs
