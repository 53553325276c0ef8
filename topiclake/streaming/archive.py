"""A lasting archive of topics, and the positions up to which a group has stored them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topiclake.streaming.changelog import read_changes, write_batch
from topiclake.streaming.positions import unseen_records

ARCHIVE = ("partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary, "
           "headers array<struct<key: string, value: binary>>, topic string, day date")
COMMITS = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string"


def start_archive(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Land every record once in ``{root}/archive``, a folder per topic and UTC day of its time.

    The file sink lists the files of finished micro-batches, so a restart
    neither loses nor repeats any. Read the folder with Spark, which keeps to
    that list.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    writer = (unseen_records(stream).withColumn("day", day).writeStream.queryName("archive").format("parquet")
              .outputMode("append").partitionBy("topic", "day").option("path", f"{root}/archive")
              .option("checkpointLocation", f"{root}/checkpoint-archive"))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def archive_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ARCHIVE).parquet(f"{root}/archive")


def start_commits(spark: SparkSession, root: str, group_id: str, once: bool = True) -> StreamingQuery:
    """Commit a group's positions, from what its archive holds.

    Reading stored records, it can't run ahead of them. A position is the
    greatest offset stored plus one and never falls; records that arrive late,
    below it, are stored and counted like others. Every change is a row of the
    commit log.
    """
    stored = spark.readStream.schema(ARCHIVE).parquet(f"{root}/archive")
    read = stored.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"),
                                                    F.count(F.lit(1)).alias("records"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
                                 F.current_timestamp().alias("committed_at"), F.col("records").cast("string").alias("metadata")),
                    f"{root}/group_commits", batch_id)

    writer = (read.writeStream.queryName(f"commits-{group_id}").outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{root}/checkpoint-commits"))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def commit_log(spark: SparkSession, root: str) -> DataFrame:
    """All commits of a group, as other groups' commit logs hold them; ``metadata`` says how many records were read."""
    return read_changes(spark, f"{root}/group_commits", COMMITS).drop("batch_id")
