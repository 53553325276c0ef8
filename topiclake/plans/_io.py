"""Shared reading and writing for the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from topiclake.session import job_dir
from topiclake.sources.commits import read_commits
from topiclake.sources.topics import read_topic, table_path

ALL_TOPICS = ("text", "simple", "object", "person", "command")
JSON_TOPICS = ("object", "person", "command")


def topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, name))


def topics(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = ALL_TOPICS) -> DataFrame:
    """Several topic logs as one DataFrame; ``topic`` tells them apart."""
    return reduce(DataFrame.unionByName, [topic(spark, tables_dir, n) for n in names])


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_commits(spark, f"{tables_dir.rstrip('/')}/group_commits.parquet")


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return job_dir(spark, job, tables_dir)


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table so that a rerun replaces it, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_lines(spark: SparkSession, df: DataFrame, line_col: str, path: str) -> DataFrame:
    """Write one text line per row to ``path`` and return the rows.

    The rows are computed once: they are stored as a table beside the text
    sink, which is written from that table, and the table is returned.
    """
    table = write_table(spark, df, path + "-table")
    table.select(line_col).write.mode("overwrite").text(path)
    return table
