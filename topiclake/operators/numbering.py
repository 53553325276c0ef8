"""Consecutive numbers for rows, without ordering a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: list[str], blocks: list[str], order: list[str], name: str,
                copies: bool = False) -> DataFrame:
    """Add ``name``: 0, 1, 2 and so on within each ``group``, by ``blocks`` and then by ``order``.

    The block columns cut a group into parts that tasks number on their own,
    each shifted by the sizes of the blocks before it. Rows that tie in
    ``order`` are numbered in any order; with ``copies`` they are copies of
    each other, of which one stays. Whole rows are shuffled and sorted once.
    """
    # A struct is never null, so that parts with null keys can be joined without another shuffle.
    rows = rows.withColumn("_part", F.struct(*group, *blocks)).repartition("_part")
    if copies:
        rows = rows.dropDuplicates(["_part", *order])
    earlier = Window.partitionBy(*[f"_part.{c}" for c in group]).orderBy(*[f"_part.{c}" for c in blocks]).rowsBetween(
        Window.unboundedPreceding, -1)
    before = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return rows.withColumn(name, number).join(before, "_part").withColumn(name, F.col("_before") + F.col(name)).drop(
        "_part", "_before")
