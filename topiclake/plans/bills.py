"""Bill jobs: customers with their current orders, keyed by payload id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclake.operators import bills as B
from topiclake.operators.decode import decode_orders, decode_persons
from topiclake.operators.grouping import linked_ids
from topiclake.operators.history import overlapping_periods, state_periods
from topiclake.operators.tables import (ID_ORDER, PERSON_COLS, latest_by_id, latest_of, live_orders, live_persons,
                                        with_payload_id)
from topiclake.plans._io import output_dir, topic, write_lines, write_table
from topiclake.sources.publishing import publish_table
from topiclake.sources.topics import one_per_position


def persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_persons(decode_persons(topic(spark, tables_dir, "person")))


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_orders(decode_orders(topic(spark, tables_dir, "command")))


def bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bill per live customer with all their live orders.

    The bill table is rewritten whole: every current bill is upserted and the
    bills of deleted customers disappear. The bill topic gets each current
    bill as JSON keyed by person id and a tombstone (null value) for each
    customer whose last record deletes them, so the topic compacts to the
    table.
    """
    base = output_dir(spark, "bills", tables_dir)
    state = latest_by_id(decode_persons(topic(spark, tables_dir, "person")), "person_id", PERSON_COLS,
                         keep_deleted=True)
    live = state.where(F.col("kind") == "upsert").drop("kind")
    table = write_table(spark, B.build_bills(live, orders(spark, tables_dir)), base + "/table")
    upserts = B.bill_json(table).select(F.col("person_id").cast("string").alias("key"), "value")
    deletes = state.where(F.col("kind") == "tombstone").select(
        F.col("person_id").cast("string").alias("key"), F.lit(None).cast("string").alias("value"))
    publish_table(upserts.unionByName(deletes), "bill", base + "/bill")
    return table


def bill_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current bill as a JSON record keyed by person id, orders in the processed shape."""
    b = B.build_bills(persons(spark, tables_dir), orders(spark, tables_dir))
    return B.bill_json(b).select(F.col("person_id").cast("string").alias("key"), "value")


def render_bill_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current bill as one JSON line without order owner ids, written to a text sink."""
    b = B.build_bills(persons(spark, tables_dir), orders(spark, tables_dir))
    lines = B.bill_json(b, with_owner=False).select("person_id", F.col("value").alias("line"))
    return write_lines(spark, lines, "line", output_dir(spark, "bill-lines", tables_dir) + "/lines")


def person_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.person_orders(persons(spark, tables_dir), orders(spark, tables_dir))


def persons_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    owners = orders(spark, tables_dir).where(F.col("person_id").isNotNull()).select("person_id").distinct()
    return (persons(spark, tables_dir).join(owners, "person_id", "left_anti")
            .select("person_id", "first_name", "last_name", "email"))


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders on no bill: owner missing ('no_owner') or not a live person ('unknown_person')."""
    o = orders(spark, tables_dir)
    p = persons(spark, tables_dir).select("person_id")
    no_owner = o.where(F.col("person_id").isNull()).select("order_id", "person_id", F.lit("no_owner").alias("reason"))
    unknown = (o.where(F.col("person_id").isNotNull()).join(p, "person_id", "left_anti")
               .select("order_id", "person_id", F.lit("unknown_person").alias("reason")))
    return no_owner.unionByName(unknown)


def order_counts_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders per owner id, whether or not that owner exists."""
    return (orders(spark, tables_dir).where(F.col("person_id").isNotNull())
            .groupBy("person_id").agg(F.count(F.lit(1)).alias("orders")))


def owner_changes(decoded_orders: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Signed rows (-1 old owner, +1 new owner) at each record that changes an order's owner.

    An order's owner is the personId of its last upsert; none before any
    record, after a tombstone, or when personId is null. The previous owner
    is found inside one-minute buckets of an order's records; the first
    record of a bucket takes the last owner of the order's previous bucket,
    from a per-(order, bucket) summary. So even an order written millions of
    times is never ordered in one task.
    """
    rows = with_payload_id(decoded_orders, "order_id").select(
        "order_id", "partition", "offset", "timestamp",
        F.when(F.col("kind") == "upsert", F.col("person_id")).alias("owner"),
        F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000)).alias("bucket"))
    last = rows.groupBy("order_id", "bucket").agg(
        F.max_by(F.struct("owner"), F.struct(*ID_ORDER)).alias("last"))
    carried = last.select(
        "order_id", "bucket",
        F.lag(F.col("last.owner")).over(Window.partitionBy("order_id").orderBy("bucket")).alias("carried"))
    w = Window.partitionBy("order_id", "bucket").orderBy(*ID_ORDER)
    with_prev = rows.join(carried, ["order_id", "bucket"]).select(
        "*", F.row_number().over(w).alias("rn"), F.lag("owner").over(w).alias("in_bucket"))
    changed = (with_prev.withColumn("prev", F.when(F.col("rn") == 1, F.col("carried")).otherwise(F.col("in_bucket")))
               .where(~F.col("owner").eqNullSafe(F.col("prev"))))
    retract = changed.where(F.col("prev").isNotNull()).select(
        "order_id", "partition", "offset", F.col("prev").alias("person_id"), F.lit(-1).alias("sign"))
    add = changed.where(F.col("owner").isNotNull()).select(
        "order_id", "partition", "offset", F.col("owner").alias("person_id"), F.lit(1).alias("sign"))
    return retract.unionByName(add)


def order_owner_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = one_per_position(topic(spark, tables_dir, "command"), "timestamp", "key", "value")
    return owner_changes(decode_orders(rec))


def person_versions(spark: SparkSession, tables_dir: str, bucket_seconds: int = 60) -> DataFrame:
    """Every valid person record with its validity interval.

    valid_to is the timestamp of the id's next non-bad record. A customer
    updated all the time would put every version in one task under a plain
    window, so versions are cut into time buckets: the next record inside a
    bucket comes from a window over the bucket, and the next record after a
    bucket's last one is the first record of the id's following bucket.
    """
    rec = one_per_position(topic(spark, tables_dir, "person"), "timestamp", "key", "value")
    rows = with_payload_id(decode_persons(rec), "person_id").withColumn(
        "bucket", F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000)))
    firsts = rows.groupBy("person_id", "bucket").agg(
        F.min(F.struct(*ID_ORDER)).alias("first"))
    next_first = firsts.select(
        "person_id", "bucket",
        F.lead(F.col("first.timestamp")).over(Window.partitionBy("person_id").orderBy("bucket")).alias("next_bucket_ts"))
    w = Window.partitionBy("person_id", "bucket").orderBy(*ID_ORDER)
    versions = rows.join(next_first, ["person_id", "bucket"]).withColumn(
        "valid_to", F.coalesce(F.lead("timestamp").over(w), F.col("next_bucket_ts")))
    return versions.where(F.col("kind") == "upsert").select(
        "person_id", "first_name", "last_name", "email", F.col("timestamp").alias("valid_from"),
        "valid_to", "partition", "offset")


def bill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each order stood on each customer's bill.

    An order is on a bill while it names the customer as its owner and both
    exist. Rows without ``valid_to`` are the current bills; those that hold at
    an instant are the bills as they stood then. Orders' owners over time are
    written as a table first.
    """
    persons_ = with_payload_id(decode_persons(topic(spark, tables_dir, "person")), "person_id")
    orders_ = with_payload_id(decode_orders(topic(spark, tables_dir, "command")), "order_id")
    live = F.when(F.col("kind") == "upsert", F.lit(True))
    known = state_periods(persons_, "person_id", live).drop("state")
    owned = state_periods(orders_, "order_id", F.when(F.col("kind") == "upsert", F.col("person_id")))
    owned = write_table(spark, owned.withColumnRenamed("state", "person_id"),
                        output_dir(spark, "bill-history", tables_dir) + "/owners")
    return overlapping_periods(owned, known, "person_id").select("person_id", "order_id", "valid_from", "valid_to")


def merged_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bill per customer, however many ids the customer is registered under.

    Customers who ever used the same email address are the same, as are those
    linked through others; only existing ones count. Letter case and white space
    around addresses don't matter. The smallest id stands for the customer.
    """
    base = output_dir(spark, "merged-bills", tables_dir)
    records = with_payload_id(decode_persons(topic(spark, tables_dir, "person")), "person_id")
    live = write_table(spark, latest_of(records, "person_id", []).select("person_id"), base + "/live")
    email = F.regexp_replace(F.lower("email"), r"(?U)^\s+|\s+$", "")
    used = (records.where(F.col("kind") == "upsert").select("person_id", F.when(email != "", email).alias("email"))
            .join(live, "person_id", "left_semi"))
    same = linked_ids(used, "person_id", "email", base + "/links").withColumnRenamed("id", "person_id")
    customers = live.join(same, "person_id", "left").select(
        "person_id", F.coalesce("root", "person_id").alias("customer_id"))
    owned = orders(spark, tables_dir).select("person_id", "order_id").join(customers, "person_id")
    rows = customers.select("customer_id", "person_id", F.lit(None).cast("int").alias("order_id")).unionAll(
        owned.select("customer_id", F.lit(None).cast("int"), "order_id"))
    return rows.groupBy("customer_id").agg(F.sort_array(F.collect_list("person_id")).alias("person_ids"),
                                           F.sort_array(F.collect_list("order_id")).alias("order_ids"))
