"""Helpers the corpus operators share: work tables, Arrow slices, bounded samples."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.session import shared_root

SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate data, on storage all executors share."""
    return f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a work table and read it back.

    This cuts the lineage, so a lost executor costs its own tasks only, and it
    gives the planner the table's real size for choosing joins.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all if there are fewer."""
    total = df.count()
    if total <= rows:
        return df
    parts = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(parts))
                    < int(parts * rows / total))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes, or one row."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start, n = 0, batch.num_rows
    while start < n:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array (null: empty) and each row's bounds in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def spread_join(rows: DataFrame, table: DataFrame, key: str, how: str = "inner",
                share: float = 0.001, parts: int = 64) -> DataFrame:
    """Join ``rows`` with ``table`` on ``key`` where a few keys may hold most of ``rows``.

    Rows of a key with at least ``share`` of all rows are dealt over ``parts``
    parts, and that key's rows of ``table`` are repeated for each. No more than
    ``1 / share`` keys can be hot, so their list is safe to broadcast. ``how``
    is ``inner`` or ``left``.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("n"))
    hot = written(counts.join(F.broadcast(counts.agg(F.sum("n").alias("total"))), F.col("n") >= share * F.col("total"))
                  .select(F.col(key).alias("hot_key"), F.lit(parts).alias("hot_parts")), "hot-keys")
    dealt = (rows.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("hot_key")), "left")
             .withColumn("hot_part", F.coalesce(F.pmod(F.xxhash64(*rows.columns), "hot_parts"), F.lit(0)))
             .drop("hot_key", "hot_parts"))
    repeated = (table.join(F.broadcast(hot), F.col(key) == F.col("hot_key"), "left")
                .withColumn("hot_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("hot_parts", F.lit(1)) - 1)))
                .drop("hot_key", "hot_parts"))
    return dealt.join(repeated, [key, "hot_part"], how).drop("hot_part")
