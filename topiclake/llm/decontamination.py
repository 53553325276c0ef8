"""Find benchmark items that leaked into training documents.

Leaks are often edited, so whole-passage lookups miss them. Three steps find them:

1. Seeds. Three words of a benchmark item that follow each other, or would if one
   word were left out, are a seed. Texts are read the same way, so a seed outlasts
   a word replaced, added or taken out between its own. Only rare seeds count: those
   in far more documents than an item's others are everyday phrases.
2. Candidates. A scan of the documents keeps what passes a fixed-size bitmap of the
   seeds, and a join with the rare seeds counts how many a document and an item
   share. Items long enough need two.
3. Alignment. The Smith-Waterman score of the item against the whole document
   decides. It counts matches, replaced, added and missing words. Only documents
   with candidates are sent there, each once with all its items.

Items of one or two words are their own seed and match exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclake.llm.support import flat_bytes, read_table, slices, spread_join, written
from topiclake.llm.wordhash import NOT_ALPHANUMERIC, mix, ngram_hashes, word_hashes

SEED_WORDS = 3
# Distances of a seed's second and third word from its first.
SEED_SHAPES = [(1, 2), (1, 3), (2, 3)]
# Seeds in over this many times as many documents as an item's middle seed are everyday phrases.
EVERYDAY = 8
# Shorter items may keep a single seed after an edit.
TWO_SEEDS_FROM = 12
MATCH, MISMATCH, GAP = 2, -1, -1
BITMAP_BITS = 1 << 24
_PLACE = np.random.default_rng(11).integers(1, 2**63, SEED_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Beyond ASCII: what belongs to no word, and letters of scripts that put no spaces between words.
_BETWEEN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*)"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and each text's bounds in them."""
    data, _ = flat_bytes(texts)
    if (data > 127).any():
        texts = pc.replace_substring_regex(texts, _BETWEEN, " ")
        # Letters of these scripts take three bytes or more, the first of them above 0xDF.
        if (data > 0xDF).any():
            texts = pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
    return word_hashes(*flat_bytes(texts), NOT_ALPHANUMERIC)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of ``BITMAP_BITS`` bits over column ``hash``; its size does not grow with the data."""
    slot = F.shiftrightunsigned("hash", 40)
    words = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, 40) & 63 as int))")).alias("bits"))
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    table = words.toArrow()
    out[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def _known(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bitmap[(hashes >> np.uint64(40)).astype(np.int64)]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, rows = _words(part.column("text"))
            yield pa.RecordBatch.from_arrays([
                part.column("item_key"), part.column("item_id"),
                pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(words.view(np.int64)))],
                ["item_key", "item_id", "words"])


def seeds_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of a run of words, with the places of each one's first and last word."""
    hashes, places, ends = [], [], []
    for second, third in SEED_SHAPES:
        n = max(0, len(words) - third)
        hashes.append(mix(words[:n] * _PLACE[0] + words[second:second + n] * _PLACE[1] + words[third:third + n] * _PLACE[2]))
        places.append(np.arange(n))
        ends.append(np.arange(n) + third)
    return np.concatenate(hashes), np.concatenate(places), np.concatenate(ends)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every seed of an item, and its number of words."""
    for batch in batches:
        for key, words in zip(batch.column("item_key").to_pylist(), batch.column("words")):
            words = words.values.to_numpy().view(np.uint64)
            seeds = np.unique(ngram_hashes(words, SEED_WORDS) if len(words) < SEED_WORDS else seeds_of(words)[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seeds), key)), pa.array(seeds.view(np.int64)),
                                              pa.array(np.full(len(seeds), len(words), np.int32))],
                                             ["item_key", "hash", "n_words"])


def _hits(bitmap, short: bool):
    """Distinct seeds per document that pass the bitmap; runs of one and two words only for ``short`` items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words, rows = _words(part.column("text"))
                found = [seeds_of(words)]
                for size in (1, 2) if short else ():
                    if len(words) >= size:
                        runs = ngram_hashes(words, size)
                        found.append((runs, np.arange(len(runs)), np.arange(len(runs)) + size - 1))
                hashes, firsts, lasts = (np.concatenate(x) for x in zip(*found))
                known = np.flatnonzero(_known(bitmap.value, hashes))
                row = np.searchsorted(rows, firsts[known], side="right") - 1
                inside = lasts[known] < rows[row + 1]
                hits = np.unique(np.stack([row[inside], hashes[known[inside]].view(np.int64)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(part.column("doc_id").to_numpy()[hits[0]]), pa.array(hits[1])],
                                                 ["doc_id", "hash"])
    return run


def _candidates(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Pairs of document and item (``doc_id``, ``item_key``) that share enough rare seeds."""
    frequency = hits.groupBy("hash").agg(F.count("*").alias("documents"))
    usual = F.median("documents").over(Window.partitionBy("item_key"))
    rare = written(seeds.join(frequency, "hash").withColumn("usual", usual)
                   .where(F.col("documents") <= EVERYDAY * F.col("usual")).select("hash", "item_key", "n_words"), "rare-seeds")
    needed = F.when(F.col("n_words") < TWO_SEEDS_FROM, 1).otherwise(2)
    return (spread_join(hits, rare, "hash").groupBy("doc_id", "item_key", needed.alias("needed"))
            .agg(F.countDistinct("hash").alias("shared")).where("shared >= needed").select("doc_id", "item_key"))


def _with_candidates(bitmap):
    """Documents whose id may be among the candidates'."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_known(bitmap.value, batch.column("hash").to_numpy().view(np.uint64))))
    return run


def align(document: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of ``item`` in ``document``, and the word after the match's end."""
    places = np.arange(1, len(document) + 1) * -GAP
    row = np.zeros(len(document) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        step = np.where(document == word, MATCH, MISMATCH)
        cell = np.maximum(np.maximum(row[:-1] + step, row[1:] + GAP), 0)
        # A gap along the document costs GAP per word from the best earlier cell.
        row[1:] = np.maximum.accumulate(cell + places) - places
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _aligned(min_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words, rows = _words(part.column("text"))
                found = []
                for i, (doc_id, items) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("items"))):
                    document = words[rows[i]:rows[i + 1]]
                    items = items.values
                    for item_id, item in zip(items.field("item_id").to_pylist(), items.field("words")):
                        item = item.values.to_numpy().view(np.uint64)
                        # Only matches add to the score, so too few common words decide without an alignment.
                        if np.isin(item, document).sum() >= min_score * len(item):
                            best, end = align(document, item)
                            found.append((doc_id, item_id, best / (MATCH * len(item)), end))
                columns = zip(*found) if found else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64(), pa.int64()])],
                    ["doc_id", "item_id", "score", "end_word"])
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds, exactly or edited.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Words are runs of letters and digits,
    without regard to case; in scripts without spaces, such as Chinese, Japanese
    and Thai, every letter is a word. Returns ``doc_id``, ``item_id``, ``score``
    (the alignment's score as a share of an exact copy's) and ``end_word`` (the
    number of the document's words up to the match's end), where ``score`` is at
    least ``min_score``.

    Rows with a null id and null or empty texts match nothing. Repeated rows count once, and items with equal ``item_id`` but
    different texts are compared text by text.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8(F.lower("text")).alias("text"))
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                              F.make_valid_utf8(F.lower("text")).alias("text"))
             .where("item_id is not null and text is not null").distinct()
             .withColumn("item_key", F.xxhash64("item_id", "text")))
    items = written(items.mapInArrow(_item_words, "item_key long, item_id long, words array<long>")
                    .where(F.size("words") > 0), "items")
    seeds = written(items.mapInArrow(_seeds, "item_key long, hash long, n_words int").distinct(), "seeds")

    bitmap = spark.sparkContext.broadcast(_bitmap(seeds))
    short = not seeds.where(F.col("n_words") < SEED_WORDS).isEmpty()
    hits = written(docs.mapInArrow(_hits(bitmap, short), "doc_id long, hash long"), "hits")
    pairs = written(_candidates(hits, seeds), "pairs")

    bitmap = spark.sparkContext.broadcast(_bitmap(pairs.select(F.xxhash64("doc_id").alias("hash"))))
    chosen = docs.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(
        _with_candidates(bitmap), "doc_id long, text string, hash long").drop("hash")
    # At most one row per item, and items are short.
    own = pairs.join(items, "item_key").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "words")).alias("items"))
    return (chosen.join(own, "doc_id").mapInArrow(
                _aligned(min_score), "doc_id long, item_id long, score double, end_word long")
            .where(F.col("score") >= min_score)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("best"))
            .select("doc_id", "item_id", "best.score", "best.end_word"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
