"""Jobs that decode and profile topic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.operators import decode, logs
from topiclake.operators.tables import compact
from topiclake.plans._io import JSON_TOPICS, output_dir, topic, topics, write_table
from topiclake.sources.topics import one_per_position, utf8_text


def decode_text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text topic as typed rows: partition, offset, timestamp, key, text; one per record."""
    rec = one_per_position(topic(spark, tables_dir, "text"), "timestamp", "key", "value")
    return rec.select("partition", "offset", "timestamp", utf8_text(F.col("key")).alias("key"),
                      utf8_text(F.col("value")).alias("text"))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat message record, valid or bad, with its decoded fields."""
    rec = one_per_position(topic(spark, tables_dir, "object"), "value")
    return decode.decode_messages(rec).select("partition", "offset", "valid", "message", "author")


def decode_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person record as an upsert, tombstone or bad record."""
    rec = one_per_position(topic(spark, tables_dir, "person"), "timestamp", "key", "value")
    return decode.decode_persons(rec).select(
        "partition", "offset", "timestamp", "key", "kind", "person_id", "first_name", "last_name", "email")


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order record in the processed shape, owner ids as integers."""
    rec = one_per_position(topic(spark, tables_dir, "command"), "timestamp", "key", "value")
    return decode.decode_orders(rec).select(
        "partition", "offset", "timestamp", "key", "kind", "order_id", "name", "description", "person_id")


def bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """topic, partition, offset, reason for every undecodable JSON record."""
    parts = [
        decode.decode_messages(one_per_position(topic(spark, tables_dir, "object"), "value")),
        decode.decode_persons(one_per_position(topic(spark, tables_dir, "person"), "value")),
        decode.decode_orders(one_per_position(topic(spark, tables_dir, "command"), "value")),
    ]
    out = None
    for p in parts:
        q = p.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
        out = q if out is None else out.unionByName(q)
    return out


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad JSON records set aside as their own table, with position and reason."""
    return write_table(spark, bad_records(spark, tables_dir),
                       output_dir(spark, "quarantine", tables_dir) + "/bad_records")


def json_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """topic, field, records: how many JSON-object records carry each top-level field."""
    rec = one_per_position(topics(spark, tables_dir, JSON_TOPICS), "value")
    fields = decode.json_fields(rec).select("topic", F.explode_outer("fields").alias("field"))
    return (fields.where(F.col("field").isNotNull())
            .groupBy("topic", "field").agg(F.count(F.lit(1)).alias("records")))


def type_header_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.type_header_counts(topics(spark, tables_dir))


def duplicate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.duplicate_positions(topics(spark, tables_dir).select("topic", "partition", "offset"))


def out_of_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.out_of_order(topics(spark, tables_dir).select("topic", "partition", "offset", "timestamp"))


def keys_in_many_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.keys_in_many_partitions(topics(spark, tables_dir))


def partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.partition_stats(topics(spark, tables_dir))


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the record keys (null included) holding at least 1% of its records.

    A keyed job sends every record of one key to one task; this report names
    the keys to split or salt before running one.
    """
    return logs.hot_keys(topics(spark, tables_dir).select("topic", "partition", "offset", "key"))


def compact_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person and order logs compacted: last record per key, tombstones kept."""
    out = compact(topics(spark, tables_dir, ("person", "command")))
    return out.select("topic", utf8_text(F.col("key")).alias("key"), "partition", "offset", "timestamp", "value")


def deleted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the person and order logs whose last record is a tombstone."""
    out = compact(topics(spark, tables_dir, ("person", "command")))
    return out.where(F.col("value").isNull()).select(
        "topic", utf8_text(F.col("key")).alias("key"), "partition", "offset", "timestamp")
