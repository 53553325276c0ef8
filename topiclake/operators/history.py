"""Histories: for how long an id was in which state, and how two histories overlap.

The state of an id at an instant is set by its record with the greatest
(timestamp, partition, offset) up to then. An id written all the time would
fill one task under a plain window, so its records are ordered within buckets of
time, and a summary of one row per id and bucket carries states across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.operators.joins import join_busy_keys

BUCKET_SECONDS = 60


def state_periods(records: DataFrame, id_col: str, state: Column, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Longest periods in which each id keeps one ``state``; none where the state is null.

    Returns the id, ``state``, ``valid_from`` and ``valid_to`` (the first instant
    after the period, null if it lasts). Of records with one timestamp only the
    last counts, so no period is empty. Copies of a record change nothing.
    """
    moments = (records.groupBy(id_col, "timestamp")
               .agg(F.max_by(F.struct(state.alias("state")), F.struct("partition", "offset")).alias("last"))
               .select(id_col, "timestamp", "last.state",
                       F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000)).alias("bucket")))
    across = Window.partitionBy(id_col).orderBy("bucket")
    within = Window.partitionBy(id_col, "bucket").orderBy("timestamp")

    ends = moments.groupBy(id_col, "bucket").agg(F.max_by(F.struct("state"), "timestamp").alias("last"))
    carried = ends.select(id_col, "bucket", F.lag("last.state").over(across).alias("carried"))
    changes = (moments.join(carried, [id_col, "bucket"])
               .withColumn("before", F.when(F.row_number().over(within) == 1, F.col("carried"))
                           .otherwise(F.lag("state").over(within)))
               .where(~F.col("state").eqNullSafe(F.col("before"))).select(id_col, "bucket", "timestamp", "state"))

    starts = changes.groupBy(id_col, "bucket").agg(F.min("timestamp").alias("first"))
    following = starts.select(id_col, "bucket", F.lead("first").over(across).alias("following"))
    return (changes.join(following, [id_col, "bucket"])
            .select(id_col, "state", F.col("timestamp").alias("valid_from"),
                    F.coalesce(F.lead("timestamp").over(within), F.col("following")).alias("valid_to"))
            .where(F.col("state").isNotNull()))


def overlapping_periods(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Periods during which a row of ``left`` and one of ``right`` with the same key both hold.

    Both have ``valid_from`` and ``valid_to``; the result has the other columns
    of both. Where neither side's periods adjoin, the result's do not either.
    Keys that hold much of ``left`` are split over tasks.
    """
    other = right.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    both = join_busy_keys(left, other, key).withColumns({
        "valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to")})
    return both.where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))).drop("_from", "_to")
