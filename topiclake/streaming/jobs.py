"""The streaming jobs: relay, word count, enrichment, tables, joins and bills.

Each ``start_*`` function declares a query and starts it, by default to
process the input available now and stop (``once=False`` keeps it running);
starting it again later continues from its checkpoint. :func:`run` waits for
a query and raises its failure. Each ``*_table`` function reads the job's
current result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topiclake.functions.text import default_tokens
from topiclake.operators import bills as B
from topiclake.operators.decode import decode_messages, decode_orders, decode_persons
from topiclake.operators.logs import OFFSET_BLOCK
from topiclake.operators.tables import PERSON_COLS, latest_by_key
from topiclake.operators.words import as_text, count_words, number_occurrences, text_records, tokenize
from topiclake.plans.messages import info_value, infos, relay_lines
from topiclake.streaming import keyed_state as K
from topiclake.streaming.changelog import compact_changes, read_changes, write_batch
from topiclake.streaming.positions import unseen_values


def _start(df: DataFrame, root: str, name: str, sink: Callable[[DataFrame, int], None], mode: str,
           once: bool = True) -> StreamingQuery:
    K.release_state_early(df.sparkSession)
    w = (df.writeStream.queryName(name).outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", f"{root}/checkpoint"))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- relay -------------------------------------------------------------------

def start_relay(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Relay the simple topic as console lines; each record once, across restarts."""
    lines = relay_lines(unseen_values(stream))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, f"{root}/table", batch_id)
        batch.select("line").write.mode("overwrite").text(f"{root}/lines/{batch_id}")
        batch.unpersist()
    return _start(lines, root, "relay", sink, "append", once)


def relay_table(spark: SparkSession, root: str) -> DataFrame:
    return read_changes(spark, f"{root}/table", "partition int, offset bigint, line string").drop("batch_id")


# -- word count --------------------------------------------------------------

def start_word_count(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """All-time word counts; each changed count goes to the words changelog.

    Each micro-batch reports, as observed metrics in the query's progress,
    how many records and tokens it counted.
    """
    # split once, for the metrics and the counts
    rec = text_records(stream).select(default_tokens(F.col("text")).alias("tokens"))
    tapped = rec.observe("word_count_tap", F.count(F.lit(1)).alias("records"), F.sum(F.size("tokens")).alias("tokens"))
    counts = count_words(tapped, lambda tokens: tokens, col="tokens")

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"),
                           F.lit(False).alias("deleted"))
        write_batch(out, f"{root}/words", batch_id)
    return _start(counts, root, "word_count", sink, "update", once)


def word_count_table(spark: SparkSession, root: str) -> DataFrame:
    ch = read_changes(spark, f"{root}/words", "key string, value string, deleted boolean")
    return compact_changes(ch, ["key"]).select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("count"))


# -- message enrichment ------------------------------------------------------

def start_message_info(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Infos of valid messages to the infos folder; bad records to a quarantine folder."""
    decoded = decode_messages(unseen_values(stream))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(~F.col("valid")).select("topic", "partition", "offset", "reason"),
                    f"{root}/quarantine", batch_id)
        info = infos(batch)
        write_batch(info.withColumn("value", info_value()), f"{root}/infos", batch_id)
        batch.unpersist()
    return _start(decoded, root, "message_info", sink, "append", once)


def message_info_table(spark: SparkSession, root: str) -> DataFrame:
    return read_changes(spark, f"{root}/infos",
                        "partition int, offset bigint, message string, author string, size int, value string"
                        ).select("partition", "offset", "message", "author", "size")


# -- latest persons by record key --------------------------------------------

PERSON_KEY_SCHEMA = ("key string, person_id int, first_name string, last_name string, email string, "
                     "partition int, offset bigint, deleted boolean")


def start_latest_persons(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """The latest-value person table by record key; deletes become deleted rows."""
    table = latest_by_key(decode_persons(stream), ["person_id", *PERSON_COLS], keep_deleted=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("key", "person_id", *PERSON_COLS, "partition", "offset",
                                 (F.col("kind") == "tombstone").alias("deleted")), f"{root}/table", batch_id)
    return _start(table, root, "latest_persons", sink, "update", once)


def latest_persons_table(spark: SparkSession, root: str) -> DataFrame:
    return compact_changes(read_changes(spark, f"{root}/table", PERSON_KEY_SCHEMA), ["key"])


# -- record-key left join ------------------------------------------------------

def keyed_sides(persons: DataFrame, orders: DataFrame) -> DataFrame:
    """Both sides of a record-key join in one aggregate: latest person and order per key.

    A streaming query cannot join two updating tables, but one update-mode
    aggregate can keep the latest record of each side under the same key.
    """
    p = decode_persons(persons).where(F.col("key").isNotNull() & (F.col("kind") != "bad")).select(
        "key", "partition", "offset", F.lit("p").alias("side"),
        F.struct("kind", "person_id").alias("pv"), F.lit(None).cast("struct<kind:string,order_id:int,person_id:int>").alias("ov"))
    o = decode_orders(orders).where(F.col("key").isNotNull() & (F.col("kind") != "bad")).select(
        "key", "partition", "offset", F.lit("o").alias("side"),
        F.lit(None).cast("struct<kind:string,person_id:int>").alias("pv"), F.struct("kind", "order_id", "person_id").alias("ov"))
    both = p.unionByName(o)
    order = F.struct("offset", "partition")
    return both.groupBy("key").agg(
        F.max_by("pv", F.when(F.col("side") == "p", order)).alias("p"),
        F.max_by("ov", F.when(F.col("side") == "o", order)).alias("o"))


def start_table_left_join(persons: DataFrame, orders: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Keep the record-key left join current; a removed person key becomes a tombstone."""
    sides = keyed_sides(persons, orders)

    def sink(batch: DataFrame, batch_id: int) -> None:
        live_o = F.col("o.kind") == "upsert"
        write_batch(batch.select(
            "key", F.col("p.person_id").alias("person_id"),
            F.when(live_o, F.col("o.order_id")).alias("order_id"),
            F.when(live_o, F.col("o.person_id")).alias("order_person_id"),
            (~F.coalesce(F.col("p.kind") == "upsert", F.lit(False))).alias("deleted")), f"{root}/table", batch_id)
    return _start(sides, root, "table_left_join", sink, "update", once)


def table_left_join_table(spark: SparkSession, root: str) -> DataFrame:
    ch = read_changes(spark, f"{root}/table",
                      "key string, person_id int, order_id int, order_person_id int, deleted boolean")
    return compact_changes(ch, ["key"])


# -- bills -----------------------------------------------------------------------

BILL_CHANGE_SCHEMA = ("person_id int, first_name string, last_name string, email string, "
                      "orders array<struct<id:int,name:string,description:string,person_id:int>>, "
                      "key string, value string, deleted boolean")


def _staged(stage1: StreamingQuery, start_stage2, once: bool) -> StreamingQuery:
    """Run the re-keying stage first when processing what is available now."""
    if once:
        run(stage1)
    return start_stage2()


def _start_bills(parts: DataFrame, root: str, name: str, once: bool) -> StreamingQuery:
    def stage2() -> StreamingQuery:
        def sink(batch: DataFrame, batch_id: int) -> None:
            out = batch.select("person_id", "first_name", "last_name", "email", "orders",
                               F.col("person_id").cast("string").alias("key"),
                               F.when(~F.col("deleted"), B.bill_value()).alias("value"), "deleted")
            write_batch(out, f"{root}/bills", batch_id)
        return _start(K.bills_from_parts(parts.sparkSession, root), root, name, sink, "update", once)
    return _staged(K.start_parts(parts, root, once), stage2, once)


def start_bills(persons: DataFrame, orders: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Maintain one bill per customer, by payload ids.

    An owner change or delete retracts the order from the old owner's bill.
    Each changed bill is upserted into the bill changelog keyed by person id
    with the JSON bill; bills of deleted customers become deletions.
    """
    return _start_bills(K.bill_parts(persons, orders), root, "bills", once)


def start_bills_by_key(persons: DataFrame, orders: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """The record-key bill topology, with retraction of replaced pairs.

    A changed key can move a pair out of one person's group and into
    another's; a group left without pairs is published as a tombstone.
    """
    return _start_bills(K.bill_parts_by_key(persons, orders), root, "bills_by_key", once)


def bills_table(spark: SparkSession, root: str) -> DataFrame:
    ch = read_changes(spark, f"{root}/bills", BILL_CHANGE_SCHEMA)
    return compact_changes(ch, ["person_id"]).select("person_id", "first_name", "last_name", "email", "orders")


# -- order counts per owner ----------------------------------------------------

def start_order_counts(orders: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Live orders per owner; an owner change or delete retracts the old owner's count."""
    stage1 = K.start_order_owners(orders, root, once)

    def stage2() -> StreamingQuery:
        counts = K.owner_counts(orders.sparkSession, root)

        def sink(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, f"{root}/counts", batch_id)
        return _start(counts, root, "order_counts", sink, "update", once)
    return _staged(stage1, stage2, once)


def order_counts_table(spark: SparkSession, root: str) -> DataFrame:
    ch = read_changes(spark, f"{root}/counts", "person_id int, orders bigint, deleted boolean")
    return compact_changes(ch, ["person_id"])


# -- running word counts ---------------------------------------------------------

def start_running_word_count(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """One running count per word occurrence, continuing across micro-batches and restarts.

    A first query lands each record once. The second keeps every word's total in
    the state store and passes occurrences on beside the totals; they are numbered
    by (partition, offset, pos), up to the word's new total.
    """
    landing = (as_text(unseen_values(stream)).select("partition", "offset", "text").writeStream.queryName("text_records")
               .format("parquet").outputMode("append").option("path", f"{root}/records")
               .option("checkpointLocation", f"{root}/checkpoint-records"))
    landing = landing.trigger(availableNow=True) if once else landing.trigger(processingTime="10 seconds")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before = batch.groupBy("word").agg((F.max("total") - F.count("pos")).alias("total"))
        # within a batch, occurrences are numbered per partition and block of offsets
        occ = batch.where(F.col("pos").isNotNull()).withColumn("block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))
        numbered = number_occurrences(occ, ["partition", "block"], ["partition", "offset", "pos"], start=before)
        write_batch(numbered, f"{root}/counts", batch_id)
        batch.unpersist()

    def counting() -> StreamingQuery:
        records = stream.sparkSession.readStream.schema("partition int, offset long, text string").parquet(f"{root}/records")
        occ = tokenize(records, default_tokens, keep=("partition", "offset"), token="word")
        totals = count_words(records).withColumnRenamed("count", "total")
        return _start(occ.unionByName(totals, allowMissingColumns=True), root, "running_word_count", sink, "update", once)
    return _staged(landing.start(), counting, once)


def running_word_count_table(spark: SparkSession, root: str) -> DataFrame:
    return read_changes(spark, f"{root}/counts",
                        "partition int, offset bigint, pos int, word string, running_count bigint").drop("batch_id")


# -- console lines ---------------------------------------------------------------

PRINTED_SCHEMA = "record string, line string, deleted boolean, published bigint"


def start_printer(records: DataFrame, root: str, group: str, once: bool = True) -> StreamingQuery:
    """Print a topic's records as lines under one consumer group.

    ``records`` has ``record`` (what identifies it in its topic), ``line``,
    ``deleted`` and ``published`` (a later version of a record has a greater
    number). The group's position is the query's checkpoint, so a restart
    prints only what was published since.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.select("record", "line", "deleted", "published"), f"{root}/table", batch_id)
        batch.where(~F.col("deleted")).select("line").write.mode("overwrite").text(f"{root}/lines/{batch_id}")
        batch.unpersist()
    return _start(records, root, group, sink, "append", once)


def printed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The newest line a group printed of each record, without records deleted since."""
    last = read_changes(spark, f"{root}/table", PRINTED_SCHEMA).groupBy("record").agg(
        F.max_by(F.struct("line", "deleted"), "published").alias("last"))
    return last.where(~F.col("last.deleted")).select("record", "last.line")
