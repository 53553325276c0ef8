"""Groups of ids that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _finished(links: DataFrame) -> bool:
    """Whether each id has one root, and no root has another above it."""
    seen = links.select("id", F.lit(1).alias("above")).unionAll(links.select("root", F.lit(0)))
    open_ends = seen.groupBy("id").agg(F.sum("above").alias("roots"), F.min("above").alias("is_root")).where(
        "roots > 1 or (roots = 1 and is_root = 0)")
    return open_ends.isEmpty()


def linked_ids(members: DataFrame, id_col: str, value: str, path: str) -> DataFrame:
    """``id`` and ``root`` of all ids that share a value with a smaller one, directly or through others.

    ``root`` is the smallest id of the group; ids without a row are their own.
    ``members`` has an id and a value per row; null values link nobody. Each id
    hangs on the smallest holder of each of its values, so a value that very many
    ids share costs one link per id. Every step then moves each id's links to the
    smallest id in sight, which halves distances. Steps are tables under ``path``.
    """
    spark: SparkSession = members.sparkSession
    pairs = members.where(F.col(value).isNotNull()).select(F.col(id_col).alias("id"), value).distinct()
    holders = pairs.groupBy(value).agg(F.min("id").alias("root"))
    links, step = pairs.join(holders, value).where("id != root").select("id", "root").distinct(), 0
    while True:
        links.write.mode("overwrite").parquet(f"{path}/step-{step}")
        links = spark.read.parquet(f"{path}/step-{step}")
        if _finished(links):
            return links
        either = links.unionAll(links.select("root", "id")).toDF("id", "other")
        least = either.groupBy("id").agg(F.min("other").alias("least"))
        # Larger neighbours first, then smaller ones.
        raised = either.where("other > id").join(least, "id").select(
            F.col("other").alias("id"), F.least("id", "least").alias("root"))
        root = raised.groupBy("id").agg(F.min("root").alias("least"))
        others = raised.join(root, "id").where("root != least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        links, step = root.toDF("id", "root").unionAll(others).distinct(), step + 1
