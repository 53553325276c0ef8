"""Word-count jobs over the text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.functions.text import default_tokens, space_tokens, unicode_tokens
from topiclake.operators import words as W
from topiclake.plans._io import output_dir, topic, write_lines, write_table
from topiclake.sources.publishing import publish_table


def _records(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return W.text_records(topic(spark, tables_dir, "text"), *extra)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count of every word of the text topic, published to the words topic.

    The topic's records are keyed by word, with the count as decimal text. A
    later run adds the counts that changed.
    """
    base = output_dir(spark, "words", tables_dir)
    counts = write_table(spark, W.count_words(_records(spark, tables_dir)), base + "/counts")
    publish_table(counts.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value")),
                  "words", base + "/words")
    return counts


def words_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words topic: key = word, value = its count as decimal text."""
    counts = W.count_words(_records(spark, tables_dir))
    return counts.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"))


def render_word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console lines of the words topic: 'word (count)', written to a text sink."""
    counts = W.count_words(_records(spark, tables_dir))
    lines = counts.select("word", F.format_string("%s (%s)", "word", "count").alias("line"))
    return write_lines(spark, lines, "line", output_dir(spark, "word-lines", tables_dir) + "/lines")


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.count_words(_records(spark, tables_dir), space_tokens)


def word_count_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.count_words(_records(spark, tables_dir), unicode_tokens)


def word_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per sending source (record key); unkeyed records are left out."""
    rec = _records(spark, tables_dir, "key").where(F.col("key").isNotNull())
    return W.count_words(rec, by=("key",))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.top_words(W.count_words(_records(spark, tables_dir)), 100)


def tokenize_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tokenize(_records(spark, tables_dir), default_tokens).withColumn("pos", F.col("pos").cast("int"))


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tokenize(_records(spark, tables_dir), space_tokens).withColumn("pos", F.col("pos").cast("int"))


def tokenize_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tokenize(_records(spark, tables_dir), unicode_tokens).withColumn("pos", F.col("pos").cast("int"))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with the word's count so far, in log time order."""
    return W.running_counts(_records(spark, tables_dir, "timestamp"))


def word_count_hourly_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.hourly_totals(_records(spark, tables_dir, "timestamp"))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred words per day that surge against all days before."""
    return W.trending(_records(spark, tables_dir, "timestamp"))


def token_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.token_metrics(_records(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    words = W.words_of(_records(spark, tables_dir), default_tokens)
    return W.distinct_estimate(words, lg_k=16)


def approx_distinct_words_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = _records(spark, tables_dir, "key").where(F.col("key").isNotNull())
    words = W.words_of(rec, default_tokens, by=("key",))
    return W.distinct_estimate(words, by=("key",), lg_k=14)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.heavy_hitters(_records(spark, tables_dir), share=0.005)
