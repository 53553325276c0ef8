"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is its set of distinct word n-grams. Two documents are linked when
their sets' Jaccard similarity reaches a threshold, and linked documents form
one group through any chain of links.

How the links are found without comparing all pairs:

1. Documents with equal sets are one class from the start, so copies cost
   nothing later.
2. A class's signature holds ``CHUNKS * WIDTH`` MinHash values of 16 bits. Two
   signatures that differ in at most ``CHUNKS * 2 - 1`` (31 of 112) values have,
   by the pigeonhole principle, a chunk of ``WIDTH`` values with at most one
   error. Leaving out each value of a chunk in turn enumerates those errors, so
   such a pair always shares a key. At similarity 0.8, where signatures differ
   in 22 values on average, a pair shares no key with probability 1e-6.
3. Classes that share keys, directly or through others, form a family. Links
   can only lie within families, and every link does.
4. The full sets of a family's classes are compared in blocks. A block returns
   which of its classes belong together, not their pairs, so a group of many near
   copies costs a row or two per member. Small families share a block. A large one
   is split into parts of bounded size, each compared with the family's first class
   as well. That joins most of the family into one group. Only classes still outside
   that group then meet all parts, since classes of one group need no more links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclake.llm.components import connected_components
from topiclake.llm.support import flat_bytes, read_table, slices, written
from topiclake.llm.wordhash import mix, shingle_sets

CHUNKS = 16
WIDTH = 7
VALUES = CHUNKS * WIDTH
# What a part of a family holds at most, on average.
PART_SHINGLES = 200_000
PART_CLASSES = 512

_RANDOM = np.random.default_rng(7)
_FACTOR = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 2**63, (CHUNKS, WIDTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = _RANDOM.integers(1, 2**63, (CHUNKS, WIDTH), dtype=np.uint64)
_BLOCK = 1 << 15
_COLUMNS = 4096


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty sets, one row each."""
    out = np.empty((len(sets), VALUES), np.uint16)
    sizes = np.cumsum([len(s) for s in sets])
    at = 0
    while at < len(sets):
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, before + _BLOCK, side="right")))
        items = np.concatenate(sets[at:stop])
        starts = np.concatenate([[0], sizes[at:stop - 1] - before]).astype(np.int64)
        for k in range(VALUES):
            least = np.minimum.reduceat(items * _FACTOR[k] + _SHIFT[k], starts)
            out[at:stop, k] = mix(least) >> np.uint64(48)
        at = stop
    return out


def _sign(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(*flat_bytes(part.column("text")), n)
                full = [i for i, s in enumerate(sets) if len(s)]
                signatures = _signatures([sets[i] for i in full]) if full else []
                packed: list = [None] * len(sets)
                for i, signature in zip(full, signatures):
                    packed[i] = signature.tobytes()
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
                    pa.array(packed, pa.binary()),
                ], ["doc_id", "n_shingles", "sum_a", "sum_b", "signature"])
    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class under every chunk with one value left out."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2048):
            part = batch.slice(at, 2048)
            data, _ = flat_bytes(part.column("signature"))
            values = data.view(np.uint16).reshape(-1, CHUNKS, WIDTH).astype(np.uint64)
            terms = (values + np.uint64(1)) * _PLACE
            keys = mix(terms.sum(axis=2, dtype=np.uint64)[:, :, None] - terms + _CHUNK)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.reshape(-1).view(np.int64)),
                pa.array(np.repeat(part.column("class_id").to_numpy(), VALUES)),
            ], ["key", "class_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and class, each class with the first one under the same key."""
    last_key = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, classes = (batch.column(c).to_numpy() for c in ("key", "class_id"))
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        firsts = classes[starts]
        if keys[0] == last_key:
            firsts[0] = first
        last_key, first = keys[-1], firsts[-1]
        firsts = np.repeat(firsts, np.diff(np.append(starts, len(keys))))
        pairs = np.unique(np.stack([firsts, classes])[:, firsts != classes], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["first", "class_id"])


def _families(classes: DataFrame) -> DataFrame:
    """Classes (``class_id``, ``signature``) that share keys with others, with the smallest of their ``family``.

    A class usually has the same few neighbours under most of its keys. It is
    linked to the smallest, and so are the others, which are few over all classes.
    """
    keys = classes.select("class_id", "signature").mapInArrow(_keys, "key long, class_id long")
    near = (keys.repartition("key").sortWithinPartitions("key", "class_id")
            .mapInArrow(_neighbours, "first long, class_id long").distinct())
    smallest = F.min("first").over(Window.partitionBy("class_id"))
    links = near.withColumn("a", smallest).select("a", F.explode(F.array("class_id", "first")).alias("b")).distinct()
    families = connected_components(links)
    return families.union(families.select("root", "root").distinct()).toDF("class_id", "family")


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(*flat_bytes(part.column("text")), n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("class_id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["class_id", "shingles"])
    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is linked with through any chain, or itself."""
    sizes = np.array([len(x) for x in sets])
    items, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(items, kind="stable")
    items, owners = items[order], owners[order]
    starts = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
    repeats = np.diff(np.append(starts, len(items)))
    # Only items that sets share matter for their intersections.
    owners = owners[np.repeat(repeats > 1, repeats)]
    columns = np.repeat(np.arange(int((repeats > 1).sum())), repeats[repeats > 1])
    common = np.zeros((len(sets), len(sets)))
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, _COLUMNS):
        low, high = np.searchsorted(columns, (at, at + _COLUMNS))
        present = np.zeros((len(sets), _COLUMNS), np.float32)
        present[owners[low:high], columns[low:high] - at] = 1
        common += present @ present.T
    links = 100 * common >= percent * (sizes[:, None] + sizes - common)
    first = np.arange(len(sets))
    while True:
        nearer = np.where(links, first, len(sets)).min(axis=1)
        nearer = np.minimum(nearer, first)[np.minimum(nearer, first)]
        if (nearer == first).all():
            return first
        first = nearer


def _block_links(percent: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("class_id")
        ids = block.column("class_id").to_numpy()
        values = block.column("shingles").combine_chunks()
        first = linked_sets(np.split(values.flatten().to_numpy(), np.cumsum(values.value_lengths().to_numpy())[:-1]),
                            percent)
        apart = first != np.arange(len(ids))
        return pa.table([pa.array(ids[first[apart]]), pa.array(ids[apart])], ["a", "b"])
    return run


def _compared(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) within blocks of classes (``class_id``, ``unit``, ``part``, ``other``)."""
    return (blocks.join(sets, "class_id").groupBy("unit", "part", "other")
            .applyInArrow(_block_links(percent), "a long, b long"))


def _linked_classes(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Groups of linked classes, as :func:`connected_components` returns them.

    ``families`` has ``class_id``, ``family`` and ``n_shingles``; ``sets`` the
    classes' ``shingles``.
    """
    sizes = families.groupBy("family").agg(F.sum("n_shingles").alias("items"), F.count("*").alias("classes"))
    parts = F.ceil(F.greatest(F.col("items") / PART_SHINGLES, F.col("classes") / PART_CLASSES))
    sizes = written(sizes.withColumn("parts", parts), "families")
    small = sizes.where("parts = 1").agg(F.sum("items"), F.sum("classes")).first()
    bundles = 1 + max((small[0] or 0) // PART_SHINGLES, (small[1] or 0) // PART_CLASSES)
    dealt = written(families.join(sizes.select("family", "parts"), "family").withColumn(
        "part", F.pmod(F.xxhash64("class_id"), "parts")), "parts")

    unit = F.when(F.col("parts") > 1, F.col("family")).otherwise(-1 - F.pmod(F.xxhash64("family"), F.lit(bundles)))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    # A family's first class is in all its parts.
    places = F.when(F.col("class_id") == F.col("family"), every).otherwise(F.array("part"))
    blocks = dealt.select("class_id", unit.alias("unit"), F.explode(places).alias("part"), F.lit(0).alias("other"))
    links = written(_compared(blocks, sets, percent), "links")
    groups = connected_components(links)

    large = dealt.where("parts > 1")
    outside = written(large.join(groups, large.class_id == groups.node, "left").where(
        F.coalesce("root", "class_id") != F.col("family")).select("class_id", "family", "n_shingles", "part"), "outside")
    rest = outside.groupBy("family").agg(F.sum("n_shingles").alias("items"), F.count("*").alias("classes")).select(
        "family", parts.alias("others"))
    if rest.isEmpty():
        return groups
    # Every part of the classes outside meets every part of the whole family.
    outside = outside.join(large.where("class_id = family").select("family", "parts"), "family").join(rest, "family")
    blocks = outside.select("class_id", F.col("family").alias("unit"), F.explode(every).alias("part"),
                            F.pmod(F.xxhash64("class_id", F.lit(1)), "others").alias("other"))
    others = F.sequence(F.lit(0).cast("long"), F.col("others") - 1)
    blocks = blocks.union(large.join(rest, "family").select(
        "class_id", F.col("family").alias("unit"), "part", F.explode(others).alias("other"))).distinct()
    return connected_components(links.union(_compared(blocks, sets, percent)))


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: one row per row of ``docs``.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Rows without ``doc_id`` are left out. Ids should be unique: rows that share one
    are grouped each by its own text. Words are runs of anything but white space, with A-Z in lower case.
    Texts of fewer than ``n`` words form one n-gram of all their words; texts
    without words, or null, have an empty set and are linked with nothing.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest ``doc_id`` of the group) and ``kept`` (whether that is this row).
    The signature bounds above hold for ``percent`` of 80 and more.
    """
    if percent < 80:
        raise ValueError("signatures are laid out for similarities of 80 percent or more")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(docs.mapInArrow(
        _sign(n), "doc_id long, n_shingles long, sum_a long, sum_b long, signature binary"), "signatures")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = written(signed.where("n_shingles > 0").groupBy(*same)
                      .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
                      .select(F.col("first.doc_id").alias("class_id"), *same, "first.signature"), "classes")

    families = _families(classes)
    families = written(families.join(classes.select("class_id", "n_shingles"), "class_id"), "members")
    sets = written(docs.join(families, docs.doc_id == families.class_id).select("class_id", "text")
                   .mapInArrow(_sets(n), "class_id long, shingles array<long>"), "shingles")
    groups = _linked_classes(families, sets, percent)
    roots = classes.join(groups, classes.class_id == groups.node, "left").select(
        *same, F.coalesce("root", "class_id").alias("component_id"))
    return (signed.join(roots, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by four-word n-grams."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), n=4)
