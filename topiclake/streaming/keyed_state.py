"""Tables that regroup another table's rows, kept in Spark's state store.

A record that changes an order's owner changes two bills, so these jobs are two
queries joined by a folder of events, the way a stream processor re-keys through
an intermediate topic. The first keeps the newest record of each order (or record
key), and the second keeps each customer's bill or count. Only what a micro-batch
touches is read and written.

A state entry that Python keeps covers a block of neighbouring ids, as calling
Python and its state costs far more than the work on one id.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from topiclake.operators.decode import decode_orders, decode_persons
from topiclake.operators.tables import ID_ORDER, with_payload_id

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A part is a customer (with a place in its log), an order, or both, as JSON; a part without either is gone.
PARTS = "person_id int, part string, version long, person string, order string"
PEOPLE = ("array<struct<micros: bigint, partition: int, offset: bigint, live: boolean, first_name: string, "
          "last_name: string, email: string>>")
ORDERS = "array<struct<id: int, name: string, description: string, person_id: int>>"

# Bits of an id that tell the ids of one block apart.
BILL_BITS = 8
ORDER_BITS = 12


def use_rocksdb(spark: SparkSession) -> None:
    """Keyed state of this kind needs the RocksDB state store provider."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def release_state_early(spark: SparkSession) -> None:
    """Let executors close the state stores of ended queries within seconds, unless the session says when.

    Every open store holds disk space of its own, and jobs of several stages
    would otherwise keep those of all stages.
    """
    interval = "spark.sql.streaming.stateStore.maintenanceInterval"
    if spark.conf.get(interval, None) is None:
        spark.conf.set(interval, "5s")


# -- bills from parts ----------------------------------------------------------

class BillParts(StatefulProcessor):
    """Per block of person ids: the newest version of every part of each bill.

    Emits the customers and the distinct orders of changed bills. Orders of a
    customer that no record names make no bill. There is one read and one write
    per block with changed bills. Versions that arrive again change nothing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getValueState("held", "bills binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = self.held.get()
        bills = json.loads(zlib.decompress(held[0])) if held is not None else {}
        known, changed = set(bills), set()
        for chunk in rows:
            ids = chunk["person_id"].astype(str).tolist()
            contents = (chunk[c].astype(object).where(chunk[c].notna(), None) for c in ("person", "order"))
            for bill, part, version, person, order in zip(ids, chunk["part"], chunk["version"].tolist(), *contents):
                parts = bills.setdefault(bill, {})
                if part not in parts or parts[part][0] <= version:
                    parts[part] = version, person, order
            changed.update(ids)
        emitted = []
        for bill in changed:
            parts = bills[bill] = {part: kept for part, kept in bills[bill].items() if kept[1:] != (None, None)}
            people, orders = (dict.fromkeys(kept[i] for kept in parts.values() if kept[i] is not None) for i in (1, 2))
            if people or (bill in known and not orders):
                emitted.append((int(bill), f"[{','.join(people)}]", f"[{','.join(orders)}]"))
        bills = {bill: parts for bill, parts in bills.items() if parts}
        if bills:
            self.held.update((zlib.compress(json.dumps(bills).encode(), 1),))
        elif held is not None:
            self.held.clear()
        if emitted:
            yield pd.DataFrame(emitted, columns=["person_id", "people", "orders"])

    def close(self) -> None:
        pass


def _person() -> Column:
    return F.to_json(F.struct(F.unix_micros("timestamp").alias("micros"), "partition", "offset",
                              (F.col("kind") == "upsert").alias("live"), "first_name", "last_name", "email"))


def _order() -> Column:
    return F.to_json(F.struct(F.col("order_id").alias("id"), "name", "description", "person_id"))


def bill_parts(persons: DataFrame, orders: DataFrame) -> DataFrame:
    """Changed customers and orders, with every bill that they are or ever were part of.

    One aggregate keeps the newest record per id and all owners it had, so a
    changed order reaches its old owner's bill as a part that is gone.
    """
    people = with_payload_id(decode_persons(persons), "person_id").select(
        F.lit("person").alias("part"), F.col("person_id").alias("owner"), _person().alias("content"), *ID_ORDER)
    owned = with_payload_id(decode_orders(orders), "order_id").select(
        F.col("order_id").cast("string").alias("part"), F.when(F.col("kind") == "upsert", F.col("person_id")).alias("owner"),
        _order().alias("content"), *ID_ORDER)
    # Customers are parts of their own bills only, orders of one bill at a time.
    rows = people.unionByName(owned).withColumn("id", F.when(F.col("part") == "person", F.col("owner")))
    newest = rows.groupBy("part", "id").agg(F.max_by(F.struct("owner", "content"), F.struct(*ID_ORDER)).alias("last"),
                                            F.collect_set("owner").alias("owners"))
    held, is_person = F.col("person_id") == F.col("last.owner"), F.col("part") == "person"
    return newest.select("part", "last", F.explode("owners").alias("person_id")).select(
        "person_id", "part", F.when(held & is_person, F.col("last.content")).alias("person"),
        F.when(held & ~is_person, F.col("last.content")).alias("order"))


def bill_parts_by_key(persons: DataFrame, orders: DataFrame) -> DataFrame:
    """Changed record keys, with the bill of every customer whose own order they hold or held."""
    def side(rows: DataFrame, name: str, value: Column) -> DataFrame:
        return rows.where(F.col("key").isNotNull() & (F.col("kind") != "bad")).select(
            F.col("key").alias("part"), "partition", "offset", F.when(F.col("kind") == "upsert", F.col("person_id")).alias(f"{name}_id"),
            F.lit(name).alias("side"), value.alias(name))

    rows = side(decode_persons(persons), "person", _person()).unionByName(
        side(decode_orders(orders), "order", _order()), allowMissingColumns=True)

    def last(name: str) -> Column:
        place = F.when(F.col("side") == name, F.struct("offset", "partition"))
        return F.max_by(F.struct(F.col(f"{name}_id").alias("owner"), F.col(name).alias("content")), place).alias(name)

    newest = rows.groupBy("part").agg(last("person"), last("order"), F.array_intersect(
        F.collect_set("person_id"), F.collect_set("order_id")).alias("owners"))
    now = (F.col("person_id") == F.col("person.owner")) & (F.col("person_id") == F.col("order.owner"))
    return newest.select("part", "person", "order", F.explode("owners").alias("person_id")).select(
        "person_id", "part", *[F.when(now, F.col(f"{name}.content")).alias(name) for name in ("person", "order")])


def start_parts(parts: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Stage 1: changed parts to ``{root}/parts``; a repeated micro-batch repeats versions, which does no harm."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("version", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/parts")
    release_state_early(parts.sparkSession)
    w = (parts.writeStream.queryName("bill_parts").outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{root}/checkpoint-parts"))
    return (w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")).start()


def bills_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """Stage 2: bills that changed; ``deleted`` where the customer is gone, or no longer has a part."""
    use_rocksdb(spark)
    # A pattern may match nothing yet.
    parts = spark.readStream.schema(PARTS).parquet(f"{root}/part[s]")
    changed = parts.withColumn("block", F.shiftright("person_id", BILL_BITS)).groupBy("block").transformWithStateInPandas(
        statefulProcessor=BillParts(), outputStructType="person_id int, people string, orders string", outputMode="Update",
        timeMode="None")
    return (changed.select("person_id", F.array_max(F.from_json("people", PEOPLE)).alias("person"),
                           F.sort_array(F.from_json("orders", ORDERS)).alias("orders"))
            .withColumn("deleted", ~F.coalesce("person.live", F.lit(False)))
            .select("person_id", "person.first_name", "person.last_name", "person.email",
                    F.when(~F.col("deleted"), F.col("orders")).alias("orders"), "deleted"))


# -- order counts ----------------------------------------------------------------

# Stands for no owner; ids have 32 bits.
NOBODY = 1 << 40
LAST = np.dtype([("micros", "<i8"), ("partition", "<i4"), ("offset", "<i8"), ("owner", "<i8")])


def _later(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """Which records come after others in the order of (micros, partition, offset)."""
    later = new["offset"] > old["offset"]
    for field in ("partition", "micros"):
        later = (new[field] > old[field]) | ((new[field] == old[field]) & later)
    return later


class OrderOwners(StatefulProcessor):
    """Per block of order ids: the owner in each order's newest record.

    Emits one step down for an order's old owner and one up for its new one.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "records binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = self.last.get()
        if held is not None:
            last = np.frombuffer(zlib.decompress(held[0]), LAST).copy()
        else:
            last = np.full(1 << ORDER_BITS, np.array((np.iinfo(np.int64).min, 0, 0, NOBODY), LAST))
        before = last["owner"].copy()
        for chunk in rows:
            new = np.empty(len(chunk), LAST)
            for field in LAST.names:
                new[field] = chunk[field].to_numpy()
            order = chunk["order_id"].to_numpy() & ((1 << ORDER_BITS) - 1)
            by_order = np.lexsort((new["offset"], new["partition"], new["micros"], order))
            new, order = new[by_order], order[by_order]
            newest = np.append(order[1:] != order[:-1], True)
            new, order = new[newest], order[newest]
            later = _later(new, last[order])
            last[order[later]] = new[later]
        self.last.update((zlib.compress(last.tobytes(), 1),))
        moved = before != last["owner"]
        steps = pd.DataFrame({"person_id": np.concatenate([before[moved], last["owner"][moved]]),
                              "step": np.repeat([-1, 1], np.count_nonzero(moved))})
        steps = steps[steps["person_id"] != NOBODY]
        if len(steps):
            yield steps.astype("int32")

    def close(self) -> None:
        pass


STEP = "person_id int, step int"


def start_order_owners(orders: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Stage 1: changes of owners to ``{root}/events``, through the file sink, which commits each micro-batch once."""
    use_rocksdb(orders.sparkSession)
    rows = with_payload_id(decode_orders(orders), "order_id").select(
        "order_id", F.unix_micros("timestamp").alias("micros"), "partition", "offset",
        F.coalesce(F.when(F.col("kind") == "upsert", F.col("person_id")), F.lit(NOBODY)).alias("owner"))
    events = rows.withColumn("block", F.shiftright("order_id", ORDER_BITS)).groupBy("block").transformWithStateInPandas(
        statefulProcessor=OrderOwners(), outputStructType=STEP, outputMode="Append", timeMode="None")
    w = (events.writeStream.queryName("order_owners").format("parquet").outputMode("append")
         .option("path", f"{root}/events").option("checkpointLocation", f"{root}/checkpoint-orders"))
    return (w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")).start()


def owner_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stage 2: live orders per owner, summed before the shuffle."""
    events = spark.readStream.schema(STEP).parquet(f"{root}/events")
    return events.groupBy("person_id").agg(F.sum("step").alias("orders")).withColumn("deleted", F.col("orders") == 0)
