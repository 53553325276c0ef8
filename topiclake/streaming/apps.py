"""Streaming jobs run over a folder of topic tables, and the two applications.

Each function processes everything available in the folder, stopping when
done; running it again resumes from the job's checkpoint, so records
already processed are neither lost nor repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.plans.messages import relay_lines
from topiclake.schemas import TOPIC_TABLES
from topiclake.session import job_dir
from topiclake.sources.topics import read_topic_stream
from topiclake.streaming import archive as A
from topiclake.streaming import jobs as J
from topiclake.streaming.changelog import BATCH, compact_changes, read_changes
from topiclake.streaming.positions import unseen_values

# Bounds what a first run over a long backlog takes in at once.
MAX_FILES = 1000


def _stream(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    # A pattern matches a table that is one file as well as a folder of files,
    # and files added later; a plain path to a single file cannot be streamed.
    return read_topic_stream(spark, f"{tables_dir.rstrip('/')}/{TOPIC_TABLES[topic]}.parque[t]",
                             max_files_per_trigger=MAX_FILES)


def relay_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "stream-relay", tables_dir)
    J.run(J.start_relay(_stream(spark, tables_dir, "simple"), root))
    return J.relay_table(spark, root)


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "stream-word-count", tables_dir)
    J.run(J.start_word_count(_stream(spark, tables_dir, "text"), root))
    return J.word_count_table(spark, root)


def message_info_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "stream-message-info", tables_dir)
    J.run(J.start_message_info(_stream(spark, tables_dir, "object"), root))
    return J.message_info_table(spark, root)


def latest_persons_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "stream-latest-persons", tables_dir)
    J.run(J.start_latest_persons(_stream(spark, tables_dir, "person"), root))
    return J.latest_persons_table(spark, root)


def table_left_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "stream-table-left-join", tables_dir)
    J.run(J.start_table_left_join(_stream(spark, tables_dir, "person"), _stream(spark, tables_dir, "command"), root))
    return J.table_left_join_table(spark, root)


def bills_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "stream-bills", tables_dir)
    J.run(J.start_bills(_stream(spark, tables_dir, "person"), _stream(spark, tables_dir, "command"), root))
    return J.bills_table(spark, root)


def bills_by_key_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "stream-bills-by-key", tables_dir)
    J.run(J.start_bills_by_key(_stream(spark, tables_dir, "person"), _stream(spark, tables_dir, "command"), root))
    return J.bills_table(spark, root)


def order_counts_by_person_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "stream-order-counts", tables_dir)
    J.run(J.start_order_counts(_stream(spark, tables_dir, "command"), root))
    return J.order_counts_table(spark, root)


def running_word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "stream-running-word-count", tables_dir)
    J.run(J.start_running_word_count(_stream(spark, tables_dir, "text"), root))
    return J.running_word_count_table(spark, root)


def archive_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All topics landed in one archive by topic and day, each record once, across restarts."""
    root = job_dir(spark, "archive-topics", tables_dir)
    J.run(A.start_archive(reduce(DataFrame.unionByName, [_stream(spark, tables_dir, t) for t in TOPIC_TABLES]), root))
    return A.archive_table(spark, root).select("topic", "partition", "offset", "day", "timestamp", "timestampType",
                                               "key", "value", "headers")


# The topics that each consumer group of the applications reads.
GROUPS = {"stream": ("text", "object", "person", "command"), "simple-consumer": ("simple",)}


def stream_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group has read and stored its topics, and how many records that were."""
    positions = []
    for group, topics in GROUPS.items():
        root = job_dir(spark, f"stream-commits-{group}", tables_dir)
        J.run(A.start_archive(reduce(DataFrame.unionByName, [_stream(spark, tables_dir, t) for t in topics]), root))
        J.run(A.start_commits(spark, root, group))
        positions.append(A.commit_log(spark, root))
    latest = F.max_by(F.struct("committed_offset", "metadata"), F.struct("committed_at", "committed_offset"))
    return (reduce(DataFrame.unionByName, positions).groupBy("group_id", "topic", "partition").agg(latest.alias("last"))
            .select("group_id", "topic", "partition", "last.committed_offset", F.col("last.metadata").cast("bigint").alias("records")))


def stream_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count, message enrichment and bills as one named application.

    The three queries start together under the application's folder (one
    checkpoint each) and resume together. The result is what the
    application published: topic, key and value of the current records of
    the words, infos and bill topics.
    """
    root = job_dir(spark, "stream-application", tables_dir)
    queries = [
        J.start_word_count(_stream(spark, tables_dir, "text"), f"{root}/word-count"),
        J.start_message_info(_stream(spark, tables_dir, "object"), f"{root}/message-info"),
        J.start_bills(_stream(spark, tables_dir, "person"), _stream(spark, tables_dir, "command"), f"{root}/bills"),
    ]
    for q in queries:
        J.run(q)
    return application_topics(spark, root)


def application_topics(spark: SparkSession, root: str) -> DataFrame:
    """Current records of the words, infos and bill topics an application wrote."""
    words = compact_changes(read_changes(spark, f"{root}/word-count/words", "key string, value string, deleted boolean"),
                            ["key"]).select(F.lit("words").alias("topic"), "key", "value")
    info = (read_changes(spark, f"{root}/message-info/infos",
                         "partition int, offset bigint, message string, author string, size int, value string")
            .select(F.lit("infos").alias("topic"), F.lit(None).cast("string").alias("key"), "value"))
    bills = compact_changes(read_changes(spark, f"{root}/bills/bills", J.BILL_CHANGE_SCHEMA), ["person_id"]).select(
        F.lit("bill").alias("topic"), "key", "value")
    return reduce(DataFrame.unionByName, [words, info, bills])


def _published(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A topic that the stream application publishes, as a stream; empty if nothing was published yet."""
    return (spark.readStream.schema(f"{schema}, {BATCH} bigint").option("basePath", folder)
            .option("maxFilesPerTrigger", str(MAX_FILES)).parquet(f"{folder[:-1]}[{folder[-1]}]")
            .withColumnRenamed(BATCH, "published"))


def stream_application_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that four consumer groups print of the simple, words, infos and bill topics.

    The stream application publishes the last three. Each group reads its topic
    as a stream under its own checkpoint, so a restart prints only lines of new
    or changed records. The result has the newest line per record: the record's
    'partition:offset' in the simple and infos topics, its key in the others.
    """
    stream_application(spark, tables_dir)
    topics = job_dir(spark, "stream-application", tables_dir)
    position = F.concat_ws(":", "partition", "offset").alias("record")
    kept = F.lit(False).alias("deleted")

    simple = relay_lines(unseen_values(_stream(spark, tables_dir, "simple"))).select(
        position, "line", kept, F.lit(0).cast("bigint").alias("published"))
    words = _published(spark, f"{topics}/word-count/words", "key string, value string, deleted boolean").select(
        F.col("key").alias("record"), F.format_string("%s (%s)", "key", "value").alias("line"), "deleted", "published")
    info = F.from_json("value", "message string, author string, size int")
    infos = _published(spark, f"{topics}/message-info/infos", "partition int, offset bigint, value string").select(
        position, F.format_string("MessageInfo{message='%s', author='%s', size=%s}",
                                  info["message"], info["author"], info["size"]).alias("line"), kept, "published")
    bill = F.from_json("value", "person struct<id:int,firstName:string,lastName:string,email:string>, "
                                "commands array<struct<id:int,name:string,description:string,personId:int>>")
    bills = _published(spark, f"{topics}/bills/bills", "key string, value string, deleted boolean").select(
        F.col("key").alias("record"),
        F.to_json(F.struct(bill["person"].alias("person"),
                           F.transform(bill["commands"], lambda c: c.dropFields("personId")).alias("commands")),
                  {"ignoreNullFields": "false"}).alias("line"), "deleted", "published")

    root = job_dir(spark, "consumer-application", tables_dir)
    groups = [("simple-consumer", "simple", simple), ("text-consumer", "words", words),
              ("object-consumer", "infos", infos), ("bill-consumer", "bill", bills)]
    for query in [J.start_printer(records, f"{root}/{group}", group) for group, _, records in groups]:
        J.run(query)
    return reduce(DataFrame.unionByName, [
        J.printed_lines(spark, f"{root}/{group}").select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"),
                                                         "record", "line") for group, topic, _ in groups])


def consumer_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumers' current lines by group and topic; see :func:`stream_application_lines`."""
    return stream_application_lines(spark, tables_dir).select("group_id", "topic", "line")
