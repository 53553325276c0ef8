"""Logs turned into latest-value tables.

Two keyings exist. A table *by record key* follows the broker: null keys are
skipped and, per key, the record with greatest (offset, partition) decides.
A table *by payload id* follows the bill rules: an upsert counts under the id
in its payload, a tombstone deletes the id written in its record key, and per
id the record with greatest (timestamp, partition, offset) decides.

Both are one aggregate with ``max_by``: Spark combines partially before the
shuffle, so a key written millions of times costs one row per map task, and
exact copies of a position cannot change the winner. Tombstones are removed
after the aggregate, never before, so a delete hides older values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.operators.decode import key_as_id

KEY_ORDER = ("offset", "partition")
ID_ORDER = ("timestamp", "partition", "offset")


def latest_by_key(decoded: DataFrame, value_cols: list[str], key: str = "key", keep_deleted: bool = False) -> DataFrame:
    """Live rows of a table by record key, with the deciding record's position.

    ``decoded`` comes from a decoder (``kind`` column); bad records are
    ignored and a tombstone removes its key. With ``keep_deleted`` removed
    keys stay with ``kind`` = 'tombstone', as a change feed needs.
    """
    rows = decoded.where(F.col(key).isNotNull() & (F.col("kind") != "bad"))
    latest = (rows.groupBy(key)
              .agg(F.max_by(F.struct("kind", *value_cols, "partition", "offset"),
                            F.struct(*KEY_ORDER)).alias("_last")))
    out = latest.select(key, *[F.col(f"_last.{c}").alias(c) for c in ["kind", *value_cols, "partition", "offset"]])
    return out if keep_deleted else out.where(F.col("kind") == "upsert").drop("kind")


def with_payload_id(decoded: DataFrame, id_col: str) -> DataFrame:
    """Non-bad records with the id they act on: payload id, or the key of a tombstone."""
    return (decoded.where(F.col("kind") != "bad")
            .withColumn(id_col, F.when(F.col("kind") == "tombstone", key_as_id(F.col("key")))
                        .otherwise(F.col(id_col)))
            .where(F.col(id_col).isNotNull()))


def latest_by_id(decoded: DataFrame, id_col: str, value_cols: list[str], keep_deleted: bool = False) -> DataFrame:
    """Live rows of a table by payload id (bill rules).

    With ``keep_deleted`` the ids whose last record is a tombstone stay, with
    ``kind`` = 'tombstone' and null values, which is what a change feed needs.
    """
    return latest_of(with_payload_id(decoded, id_col), id_col, value_cols, keep_deleted)


def latest_of(rows: DataFrame, id_col: str, value_cols: list[str], keep_deleted: bool = False) -> DataFrame:
    """Per id, the row with greatest (timestamp, partition, offset); ids already resolved."""
    latest = (rows.groupBy(id_col)
              .agg(F.max_by(F.struct("kind", *value_cols, *ID_ORDER), F.struct(*ID_ORDER)).alias("_last")))
    out = latest.select(id_col, *[F.col(f"_last.{c}").alias(c) for c in ["kind", *value_cols, *ID_ORDER]])
    return out if keep_deleted else out.where(F.col("kind") == "upsert").drop("kind")


PERSON_COLS = ["first_name", "last_name", "email"]
ORDER_COLS = ["name", "description", "person_id"]


def live_persons(decoded_persons: DataFrame) -> DataFrame:
    """person_id, first_name, last_name, email (+ deciding position) of live customers."""
    return latest_by_id(decoded_persons, "person_id", PERSON_COLS)


def live_orders(decoded_orders: DataFrame) -> DataFrame:
    """order_id, name, description, person_id (+ deciding position) of live orders."""
    return latest_by_id(decoded_orders, "order_id", ORDER_COLS)


def compact(records: DataFrame) -> DataFrame:
    """Log compaction: per topic and key bytes, the last record, tombstones kept.

    Values are not decoded; null keys are left out.
    """
    rows = records.where(F.col("key").isNotNull())
    last = (rows.groupBy("topic", "key")
            .agg(F.max_by(F.struct("partition", "offset", "timestamp", "value"), F.struct(*KEY_ORDER)).alias("_l")))
    return last.select("topic", "key", "_l.partition", "_l.offset", "_l.timestamp", "_l.value")


def without_deleted(records: DataFrame, decode: Callable[[DataFrame], DataFrame], id_col: str) -> DataFrame:
    """A log without the data of deleted ids; all columns of ``records`` stay as they are.

    A valid value belongs to the id in it, any other to the id written in its
    key. Left out are values of deleted ids, however they were keyed, and bad
    values whose id is unknown, as they may be anyone's. Null values stay, so
    tables built from the log keep their deletes.
    """
    decoded = decode(records.withColumn("_record", F.struct(*records.columns)))
    deleted = latest_by_id(decoded, id_col, [], keep_deleted=True).where(F.col("kind") == "tombstone").select(
        F.col(id_col).alias("_id"))
    owner = F.when(F.col("kind") == "upsert", F.col(id_col)).otherwise(key_as_id(F.col("key")))
    # Null values match no id and so stay in the join below.
    owned = decoded.where((F.col("kind") != "bad") | owner.isNotNull()).select(
        "_record", F.when(F.col("kind") != "tombstone", owner).alias("_id"))
    return owned.join(deleted, "_id", "left_anti").select("_record.*")
