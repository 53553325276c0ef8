"""Topic logs as DataFrames.

A topic is read either from a folder of Parquet files holding the broker
envelope columns, or from a Kafka cluster through Spark's Kafka source, which
returns the same columns. A record is identified by (topic, partition,
offset); replayed batches may store the same position more than once, always
as exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.schemas import ENVELOPE, TOPIC_TABLES

POSITION = ["topic", "partition", "offset"]


def table_path(tables_dir: str, topic: str) -> str:
    """Path of a topic's table inside a folder of topic tables."""
    return f"{tables_dir.rstrip('/')}/{TOPIC_TABLES.get(topic, topic)}.parquet"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic table with the broker record schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic folder; each new file joins a later micro-batch.

    ``file_glob`` picks the topic's files when several topics share a folder.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka(spark: SparkSession, servers: str, topics: str, stream: bool = True, **options: str) -> DataFrame:
    """Read topics from a Kafka cluster; needs the Spark Kafka connector on the classpath.

    The result has the same envelope columns as :func:`read_topic`.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
    if "includeHeaders" not in options:
        reader = reader.option("includeHeaders", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def one_per_position(df: DataFrame, *columns: str) -> DataFrame:
    """Keep one row per record position, projecting only what the caller needs.

    Copies of a position are identical, so any survivor is right. The columns
    are pruned before the shuffle, which moves only what later steps read.
    """
    keep = list(dict.fromkeys([c for c in POSITION if c in df.columns] + list(columns)))
    key = [c for c in POSITION if c in df.columns]
    kept = df.select(*keep)
    # Dealt by position first, rows are sorted once, after the shuffle.
    return (kept if df.isStreaming else kept.repartition(*key)).dropDuplicates(key)


def utf8_text(col: Column) -> Column:
    """Bytes decoded as UTF-8, each maximal invalid byte subsequence becoming U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def type_id(headers: Column, name: str = "__TypeId__") -> Column:
    """Value of the last header with the given name, decoded as UTF-8; null if absent."""
    matching = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.when(F.size(matching) > 0, utf8_text(F.element_at(matching, -1)["value"]))


def publish_kafka(records: DataFrame, servers: str) -> None:
    """Append records to Kafka; each row's ``topic`` column names its topic."""
    (records.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())
