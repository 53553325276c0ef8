"""Health checks and profiles of topic logs.

These read the raw envelope: copies of a position, create times that go
backwards, keys spread over partitions, per-partition ranges and consumer
lag. A topic partition can hold far more rows than one task should sort, so
anything ordered along a partition works on fixed blocks of offsets and
carries a small per-block summary across block edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake.sources.topics import POSITION, one_per_position, type_id, utf8_text

OFFSET_BLOCK = 1 << 20


def duplicate_positions(topics: DataFrame) -> DataFrame:
    """topic, partition, offset, copies for positions stored two or more times."""
    return (topics.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def out_of_order(topics: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose timestamp is below the greatest timestamp at smaller offsets.

    behind_us is that greatest timestamp minus this one, in microseconds.
    """
    rec = one_per_position(topics, "timestamp").withColumn("block", F.floor(F.col("offset") / block))
    part = ["topic", "partition"]
    block_max = rec.groupBy(*part, "block").agg(F.max("timestamp").alias("bmax"))
    earlier = block_max.select(
        *part, "block",
        F.max("bmax").over(Window.partitionBy(*part).orderBy("block")
                           .rowsBetween(Window.unboundedPreceding, -1)).alias("before_block"))
    w = Window.partitionBy(*part, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = rec.join(earlier, [*part, "block"]).select(
        *POSITION, "timestamp",
        F.greatest(F.max("timestamp").over(w), F.col("before_block")).alias("prev_max"))
    return (seen.where(F.col("timestamp") < F.col("prev_max"))
            .select(*POSITION, "timestamp",
                    (F.unix_micros("prev_max") - F.unix_micros("timestamp")).alias("behind_us")))


def keys_in_many_partitions(topics: DataFrame) -> DataFrame:
    """topic, key, partitions for non-null keys found in two or more partitions."""
    pairs = topics.where(F.col("key").isNotNull()).select("topic", "key", "partition").distinct()
    return (pairs.groupBy("topic", "key").agg(F.count(F.lit(1)).cast("int").alias("partitions"))
            .where(F.col("partitions") > 1)
            .select("topic", utf8_text(F.col("key")).alias("key"), "partitions"))


def partition_stats(topics: DataFrame) -> DataFrame:
    """Per topic partition: stored rows, then records counted once per position."""
    per_pos = (topics.groupBy(*POSITION)
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.first(F.col("key").isNull()).alias("null_key"),
                    F.first(F.col("value").isNull()).alias("null_value"),
                    F.first("timestamp").alias("timestamp")))
    return (per_pos.groupBy("topic", "partition")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("null_key").cast("long")).alias("null_keys"),
                 F.sum(F.col("null_value").cast("long")).alias("null_values"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp")))


def type_header_counts(topics: DataFrame) -> DataFrame:
    """topic, type_id (the last '__TypeId__' header), records."""
    rec = one_per_position(topics, "headers")
    return (rec.select("topic", type_id(F.col("headers")).alias("type_id"))
            .groupBy("topic", "type_id").agg(F.count(F.lit(1)).alias("records")))


def end_offsets(topics: DataFrame) -> DataFrame:
    """topic, partition, end_offset (greatest offset plus one)."""
    return topics.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(topics: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group and committed topic partition: committed offset, log end, records left.

    Positions are one row per group and topic partition, a size set by the
    topics' partition counts, so they are broadcast against the records.
    """
    rec = one_per_position(topics)
    pos = positions.select("group_id", "topic", "partition", "committed_offset")
    pending = (rec.join(F.broadcast(pos), ["topic", "partition"])
               .where(F.col("offset") >= F.col("committed_offset"))
               .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("pending")))
    return (pos.join(end_offsets(rec), ["topic", "partition"], "left")
            .join(pending, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "end_offset",
                    F.coalesce("pending", F.lit(0)).alias("pending")))


def hot_keys(topics: DataFrame, share: float = 0.01) -> DataFrame:
    """Record keys holding at least ``share`` of their topic's records.

    Null keys count as one key (shown as null): a keyed job sends all of
    them to one task too. Each position counts once. Per-topic totals are
    one row per topic, so they are broadcast; all keys of a topic are never
    gathered in one task.
    """
    rec = one_per_position(topics, "key")
    per_key = rec.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = rec.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    return (per_key.join(F.broadcast(totals), "topic")
            .where(F.col("records") >= F.lit(share) * F.col("total"))
            .select("topic", utf8_text(F.col("key")).alias("key"), "records",
                    (F.col("records") / F.col("total")).alias("share")))


def replay_positions(topics: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition and UTC day with records: the offset to replay from to miss none from that day on.

    Create times may go backwards, so the replay starts at the smallest offset
    of any record of the day or a later one. ``records`` is what it reads,
    ``older_records`` how many of those are from earlier days.

    Start offsets rise with the days, so each record is read by the replays of
    all days up to a last one, its ``reach``. That is found like other things
    ordered along a partition, in blocks of offsets; all else is sums by day.
    """
    part = ["topic", "partition"]
    day = F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int").alias("day")
    rec = one_per_position(topics, "timestamp").select(*POSITION, day)
    later = Window.partitionBy(*part).orderBy(F.desc("day"))
    starts = rec.groupBy(*part, "day").agg(F.min("offset").alias("first")).select(
        *part, "day", F.min("first").over(later).alias("start_offset"))

    marks = starts.groupBy(*part, F.col("start_offset").alias("offset")).agg(F.max("day").alias("reach"))
    rows = rec.unionByName(marks, allowMissingColumns=True).withColumn("block", F.floor(F.col("offset") / block))
    blocks = rows.groupBy(*part, "block").agg(F.max("reach").alias("reach"))
    before = Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*part, "block", F.max("reach").over(before).alias("carried"))
    # The default frame ends with all rows of the same offset, marks included.
    within = Window.partitionBy(*part, "block").orderBy("offset")
    reached = rows.join(carried, [*part, "block"]).select(
        *part, "day", F.greatest(F.max("reach").over(within), "carried").alias("reach")).where("day is not null")

    def step(day, records, older):
        return F.struct(day.alias("day"), records.alias("records"), older.alias("older_records"))

    n, none = F.col("n"), F.lit(0).cast("bigint")
    older = F.when(F.col("day") < F.col("reach"), n).otherwise(none)
    steps = reached.groupBy(*part, "day", "reach").agg(F.count(F.lit(1)).alias("n")).select(*part, F.inline(F.array(
        step(F.lit(-2**31), n, none), step(F.col("day") + 1, none, older), step(F.col("reach") + 1, -n, -older))))
    steps = steps.groupBy(*part, "day").agg(*[F.sum(c).alias(c) for c in ("records", "older_records")])
    so_far = Window.partitionBy(*part).orderBy("day")
    return (steps.unionByName(starts, allowMissingColumns=True)
            .select(*part, F.date_from_unix_date("day").alias("day"), "start_offset",
                    *[F.sum(c).over(so_far).alias(c) for c in ("records", "older_records")])
            .where(F.col("start_offset").isNotNull()))
