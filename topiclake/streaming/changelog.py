"""Changelog tables kept as Parquet folders per batch id."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def _nothing_written(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a retried batch replaces its own folder only."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of a changelog, with their ``batch_id``; empty if none was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not _nothing_written(error):
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")


def compact_changes(changes: DataFrame, key: list[str], deleted: str = "deleted") -> DataFrame:
    """The table a changelog describes: last change per key, deleted keys removed.

    Each key changes at most once per batch, so the batch id orders changes.
    """
    cols = [c for c in changes.columns if c not in key and c != BATCH]
    last = changes.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_l"))
    out = last.select(*key, *[F.col(f"_l.{c}").alias(c) for c in cols])
    return out.where(~F.col(deleted)).drop(deleted)
