"""Publishing to topic folders that others read: every record gets a place of its own.

A key's records all go to the partition that its hash picks, so they keep their
order and tables by key can rely on offsets. New offsets follow on from the
partition's last one. A topic keeps its number of partitions for good.

Publishing is repeatable. Records made from others remember the position they
were made from, and tables publish only what differs from the topic's latest
values, so running a job again adds nothing. One job at a time may publish to a
topic. Spark commits a write as a whole: a job that fails has added nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclake.operators.numbering import number_rows
from topiclake.schemas import ENVELOPE

PARTITIONS = 12
SOURCE = ["source_partition", "source_offset"]
# A topic folder's own columns: the broker's, and where each record was made from.
PUBLISHED = T.StructType([*ENVELOPE.fields, T.StructField(SOURCE[0], T.IntegerType()), T.StructField(SOURCE[1], T.LongType())])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """A published topic with its records' source positions; empty before the first record."""
    try:
        return spark.read.schema(PUBLISHED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED)


def publish(records: DataFrame, path: str) -> None:
    """Append records that keep the positions of the records they were made from, one each.

    ``records`` has ``topic``, ``partition``, ``offset``, ``timestamp``, ``key``
    and ``value``. Positions that the topic already holds are left out.
    """
    existing = read_published(records.sparkSession, path).select("partition", "offset")
    records.join(existing, ["partition", "offset"], "left_anti").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic", "partition",
        "offset", "timestamp", F.lit(0).alias("timestampType"),
        F.lit(None).cast(ENVELOPE["headers"].dataType).alias("headers")).write.mode("append").parquet(path)


def _append(records: DataFrame, existing: DataFrame, path: str, partitions: int) -> None:
    """Place records by key and append them; a key's records keep the order of their times and source positions."""
    placed = records.withColumns({
        "partition": F.pmod(F.xxhash64(F.coalesce("key", F.encode(F.concat_ws(":", *SOURCE), "utf-8"))), F.lit(partitions)).cast("int"),
        # Blocks that rise with time, each cut further by key.
        "_minute": F.floor(F.unix_micros("timestamp") / F.lit(60_000_000)), "_share": F.pmod(F.hash("key"), F.lit(16))})
    ends = existing.groupBy(F.col("partition").alias("_p")).agg((F.max("offset") + 1).alias("_end"))
    # One row per partition of the topic.
    numbered = number_rows(placed, ["partition"], ["_minute", "_share"], ["timestamp", *SOURCE], "_number").join(
        F.broadcast(ends), F.col("partition") == F.col("_p"), "left")
    numbered.select(*[{"offset": (F.coalesce("_end", F.lit(0)) + F.col("_number")).alias("offset")}.get(c, F.col(c))
                      for c in PUBLISHED.names]).write.mode("append").parquet(path)


def publish_keyed(records: DataFrame, path: str, partitions: int = PARTITIONS) -> DataFrame:
    """Append records made from one source topic, placed by key, and return the whole topic.

    ``records`` has ``topic``, ``key``, ``value``, ``timestamp``,
    ``source_partition`` and ``source_offset``, and may have ``headers`` and
    ``timestampType``. Records whose source position the topic already holds
    are left out. Records without key are dealt by their source position.
    """
    columns = dict.fromkeys(records.columns)
    defaults = {"timestampType": F.lit(0), "headers": F.lit(None).cast(ENVELOPE["headers"].dataType)}
    records = records.withColumns({c: v for c, v in defaults.items() if c not in columns}).withColumns(
        {c: F.col(c).cast("binary") for c in ("key", "value")})
    existing = read_published(records.sparkSession, path)
    _append(records.join(existing.select(*SOURCE), SOURCE, "left_anti"), existing, path, partitions)
    return read_published(records.sparkSession, path)


def latest_values(topic: DataFrame) -> DataFrame:
    """``key`` and latest ``value`` of a published topic; a key lives in one partition, so offsets decide."""
    return topic.groupBy("key").agg(F.max_by(F.struct("value"), "offset").alias("_l")).select("key", "_l.value")


def publish_table(table: DataFrame, topic: str, path: str, partitions: int = PARTITIONS) -> None:
    """Bring a topic up to date with a table of unique ``key`` and ``value``.

    Appends the keys whose value differs from the topic's latest, and a null
    value for keys that the table no longer has. A null value in the table
    says that the key was deleted.
    """
    spark = table.sparkSession
    table = table.select(*[F.col(c).cast("binary").alias(c) for c in ("key", "value")])
    existing = read_published(spark, path)
    last = latest_values(existing).select(F.col("key").alias("_key"), F.col("value").alias("_value"))
    new = table.join(last, F.col("key") == F.col("_key"), "full").where(
        F.col("_key").isNull() | ~F.col("value").eqNullSafe(F.col("_value")))
    records = new.select(
        F.coalesce("key", "_key").alias("key"), "value", F.lit(topic).alias("topic"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"), F.lit(None).cast(ENVELOPE["headers"].dataType).alias("headers"),
        F.lit(None).cast("int").alias(SOURCE[0]), F.lit(None).cast("bigint").alias(SOURCE[1]))
    _append(records, existing, path, partitions)
