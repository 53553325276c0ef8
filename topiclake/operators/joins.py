"""Joins in which a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "_part"


def deal_busy_keys(rows: DataFrame, table: DataFrame, key: str, share: float = 0.001,
                   parts: int = 64) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``key`` with a column ``_part`` to join on as well.

    Rows of a key holding at least ``share`` of ``rows`` are dealt over ``parts``
    parts, and that key's rows of ``table`` are repeated for each part. No more
    than ``1 / share`` keys can be that busy, so their list is broadcast. ``rows``
    is read twice and best comes from a stored table.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    busy = F.broadcast(counts.join(F.broadcast(total), F.col("n") >= F.lit(share) * F.col("total"))
                       .select(key, F.lit(True).alias("_busy")))
    dealt = rows.join(busy, key, "left").withColumn(
        PART, F.when(F.col("_busy"), F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).otherwise(0)).drop("_busy")
    repeated = table.join(busy, key, "left").withColumn(
        PART, F.explode(F.sequence(F.lit(0), F.when(F.col("_busy"), F.lit(parts - 1)).otherwise(0)).cast("array<bigint>"))
    ).drop("_busy")
    return dealt, repeated


def join_busy_keys(rows: DataFrame, table: DataFrame, key: str, **sizes: float) -> DataFrame:
    """Inner join on ``key`` that splits busy keys of ``rows``; see :func:`deal_busy_keys`."""
    dealt, repeated = deal_busy_keys(rows, table, key, **sizes)
    return dealt.join(repeated, [key, PART]).drop(PART)
