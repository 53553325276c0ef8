"""Prepare a text corpus for training: five stages from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps; its result is written as Parquet and read again for the next one. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.byte_bpe import default_ranks, encode_texts
from topiclake.llm.decontamination import benchmark_leaks
from topiclake.llm.language_mixture import fit_languages, identify_languages
from topiclake.llm.near_duplicates import near_duplicate_groups
from topiclake.llm.support import read_table, work_path, written
from topiclake.llm.toxicity import labelled_documents, learn_lexicon, score_toxicity

TOXIC_SCORE = 0.7
# Texts in known languages have nearly all their words fit; an unknown one may look like a mixture of its relatives.
MAIN_LANGUAGE_SHARE, MIXTURE_FIT, LEAST_FIT = 0.5, 0.95, 0.5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not among the rejected, usually few, ones."""
    return docs.join(written(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a lexicon learnt from the labels finds toxic."""
    lexicon = learn_lexicon(labelled_documents(docs, read_table(spark, tables_dir, "labels")))
    return _without(docs, score_toxicity(docs, lexicon).where(F.col("score") >= TOXIC_SCORE))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose words fit no known language; texts in several known ones stay."""
    found = identify_languages(docs, fit_languages(docs))
    no_mixture = (F.col("score") < MAIN_LANGUAGE_SHARE) & (F.col("fit") < MIXTURE_FIT)
    return _without(docs, found.where((F.col("lang_pred") == "und") | (F.col("fit") < LEAST_FIT) | no_mixture))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs, n=5, percent=80).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exactly or edited."""
    return _without(docs, benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document (``doc_id``, ``ids``, ``n_tokens``)."""
    return encode_texts(docs, default_ranks(), offsets=False).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = work_path(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
