"""Jobs that move whole topics: to a broker that numbers afresh, or to keys of their own ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.operators.decode import decode_orders, decode_persons, key_as_id
from topiclake.operators.logs import OFFSET_BLOCK
from topiclake.operators.numbering import number_rows
from topiclake.plans._io import commits, output_dir, topic, topics, write_table
from topiclake.schemas import ENVELOPE
from topiclake.sources.commits import group_positions
from topiclake.sources.publishing import publish_keyed
from topiclake.sources.topics import one_per_position


def moved_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Group positions after a move: how many records of the partition lie before the old position.

    Positions are one row per group and topic partition, so they are broadcast.
    """
    part = ["topic", "partition"]
    passed = (records.select(*part, "source_offset").join(F.broadcast(positions), part)
              .where(F.col("source_offset") < F.col("committed_offset"))
              .groupBy("group_id", *part).agg(F.count(F.lit(1)).alias("passed")))
    return positions.join(passed, ["group_id", *part], "left").select(
        "group_id", *part, F.coalesce("passed", F.lit(0)).cast("bigint").alias("committed_offset"),
        F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata"))


def migrate_topics(spark: SparkSession, tables_dir: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """All topics with offsets counted from 0 per partition, and every group's position moved along.

    Each record moves once, in order and otherwise unchanged, so every group
    has the same records left to read. The new topics and positions replace
    those of an earlier run.
    """
    base = output_dir(spark, "migrate-topics", tables_dir)
    old = (topics(spark, tables_dir).withColumnRenamed("offset", "source_offset")
           .withColumn("block", F.floor(F.col("source_offset") / block)))
    new = write_table(spark, number_rows(old, ["topic", "partition"], ["block"], ["source_offset"], "offset", copies=True).select(
        *ENVELOPE.names, "source_offset"), base + "/topics")
    write_table(spark, moved_positions(new, group_positions(commits(spark, tables_dir))), base + "/group_commits")
    return new.select("topic", "partition", "offset", "source_offset", "timestamp", "key", "value", "headers")


def rekey_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person and order records keyed by their own ids, an id's records together and in order.

    Records without a usable id are set aside with position and reason. A
    repeated run adds only records that were not there before.
    """
    base = output_dir(spark, "rekey-topics", tables_dir)
    published = []
    for name, decode, id_col in (("person", decode_persons, "person_id"), ("command", decode_orders, "order_id")):
        log = one_per_position(topic(spark, tables_dir, name), *ENVELOPE.names)
        decoded = decode(log.withColumn("record", F.struct("value"))).withColumn(
            "id", F.when(F.col("kind") == "tombstone", key_as_id(F.col("key"))).otherwise(F.col(id_col)))
        decoded = write_table(spark, decoded.select(
            "topic", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp",
            "timestampType", "headers", F.col("id").cast("string").alias("key"), "record.value",
            F.when(F.col("id").isNull(), F.coalesce("reason", F.lit("no_id"))).alias("reason")), f"{base}/decoded/{name}")
        write_table(spark, decoded.where("key is null").select("topic", "source_partition", "source_offset", "reason"),
                    f"{base}/set-aside/{name}")
        published.append(publish_keyed(decoded.where("key is not null").drop("reason"), f"{base}/{name}"))
    return reduce(DataFrame.unionByName, published).select(
        "topic", "source_partition", "source_offset", "partition", "offset", F.col("key").cast("string").alias("key"), "value")
