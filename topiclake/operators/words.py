"""Word counting over text topics.

Text arrives as record values; tokens come from one of the tokenizers in
:mod:`topiclake.functions.text`. Counting is a partial-then-final hash
aggregate, so a very frequent word costs one row per map task before the
shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator


import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.functions.text import default_tokens
from topiclake.sources.topics import one_per_position, utf8_text

Tokenizer = Callable[[Column], Column]


def text_records(topic: DataFrame, *extra: str) -> DataFrame:
    """One row per record: partition, offset, the extra columns and ``text``.

    Copies of a position are dropped; the value is decoded as UTF-8 with
    invalid bytes replaced. ``key`` among the extras is decoded the same way.
    """
    return as_text(one_per_position(topic, "value", *extra), *extra)


def as_text(rows: DataFrame, *extra: str) -> DataFrame:
    """Like :func:`text_records`, for rows that hold each position once."""
    cols = [c for c in ("topic", "partition", "offset") if c in rows.columns]
    cols += [utf8_text(F.col(c)).alias(c) if c == "key" else F.col(c) for c in extra]
    return rows.select(*cols, utf8_text(F.col("value")).alias("text"))


def tokenize(records: DataFrame, tokenizer: Tokenizer = default_tokens, keep: tuple[str, ...] = ("partition", "offset"),
             token: str = "token") -> DataFrame:
    """One row per token with its 0-based position ``pos`` in the record."""
    tokens = records.select(*keep, tokenizer(F.col("text")).alias("tokens"))
    out = tokens.select(*keep, F.posexplode_outer("tokens").alias("pos", token))
    return out.where(F.col("pos").isNotNull())


def words_of(records: DataFrame, tokenizer: Tokenizer, by: tuple[str, ...] = (), col: str = "text") -> DataFrame:
    """One row per token (column ``word``), keeping the ``by`` columns.

    Tokens are computed in a projection and then exploded with the outer
    form: a plain explode makes Spark infer a non-empty filter on the token
    array and push it below the projection, which would tokenize every
    record twice. Tokens are never null, so dropping null words afterwards
    only removes the placeholder rows of records without tokens.
    """
    tokens = records.select(*by, tokenizer(F.col(col)).alias("tokens"))
    return tokens.select(*by, F.explode_outer("tokens").alias("word")).where(F.col("word").isNotNull())


def count_words(records: DataFrame, tokenizer: Tokenizer = default_tokens, by: tuple[str, ...] = (),
                col: str = "text") -> DataFrame:
    """word, count over all records (optionally per extra grouping columns)."""
    return words_of(records, tokenizer, by, col).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def merge_counts(saved: DataFrame, pending: DataFrame) -> DataFrame:
    """Merge pending word counts into a saved count table by word."""
    both = saved.select("word", "count").unionByName(pending.select("word", "count"))
    return both.groupBy("word").agg(F.sum("count").alias("count"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """rank, word, count of the n most frequent words; ties by word code points.

    The ranking is a global top-n: each task keeps its n best rows before the
    single final merge, so only n rows per task cross the network.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").cast("binary")).limit(n)
    # numbering the n rows left needs one ordered pass; it never sees more than n rows
    w = Window.orderBy(F.col("count").desc(), F.col("word").cast("binary"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def running_counts(records: DataFrame, tokenizer: Tokenizer = default_tokens, bucket_seconds: int = 60) -> DataFrame:
    """partition, offset, pos, word, running_count in (timestamp, partition, offset, pos) order.

    Occurrences are cut into one-minute buckets of their record's timestamp,
    which follow the same order.
    """
    occ = tokenize(records, tokenizer, keep=("partition", "offset", "timestamp"), token="word")
    occ = occ.withColumn("bucket", F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000)))
    return number_occurrences(occ, ["bucket"], ["timestamp", "partition", "offset", "pos"])


def number_occurrences(occ: DataFrame, bucket: list[str], order: list[str], start: DataFrame | None = None) -> DataFrame:
    """Number each word's occurrences 1, 2, ... in ``order``; add ``running_count``.

    A frequent word would put every occurrence in one task if numbered with a
    plain window. Occurrences are instead cut into buckets (``bucket``
    columns, which must sort like ``order``): each bucket is numbered on its
    own and shifted by the word's occurrences in earlier buckets, taken from
    a small per-(word, bucket) count table. One shuffle of the occurrences
    serves both the counts and the numbering. ``start`` (word, total) shifts
    every count, to continue from earlier totals.
    """
    keys = ["word", *bucket]
    occ = occ.repartition(*keys)
    per_bucket = occ.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("word").orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if start is not None:
        before = before.join(start, "word", "left").select(
            *keys, (F.col("before") + F.coalesce("total", F.lit(0))).alias("before"))
    numbered = occ.join(before, keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return numbered.select("partition", "offset", F.col("pos").cast("int").alias("pos"), "word",
                           (F.col("before") + F.row_number().over(w)).alias("running_count"))


def hourly_totals(records: DataFrame, tokenizer: Tokenizer = default_tokens) -> DataFrame:
    """hour, word, count: each word's all-time total at the end of every UTC hour it occurs in."""
    hour_us = 3_600_000_000
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(hour_us)) * F.lit(hour_us))
    words = words_of(records.select(hour.alias("hour"), "text"), tokenizer, by=("hour",))
    per_hour = words.groupBy("word", "hour").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("word").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hour.select("hour", "word", F.sum("n").over(w).alias("count"))


def trending(records: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` words per UTC day whose share of all words rose most against all days before.

    ``score`` is the log-likelihood ratio of the two shares being different.
    Each word has one row per day before days are compared, and each task keeps
    only its ``n`` best words of a day for the ranking.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    daily = (words_of(records.select(day.alias("day"), "text"), default_tokens, by=("day",)).where("word != ''")
             .groupBy("word", "day").agg(F.count(F.lit(1)).alias("a")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row per day.
    totals = daily.groupBy("day").agg(F.sum("a").alias("A")).withColumn("B", F.coalesce(F.sum("A").over(earlier), F.lit(0)))
    before = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    both = daily.withColumn("b", F.coalesce(F.sum("a").over(before), F.lit(0))).join(
        F.broadcast(totals.withColumnsRenamed({"A": "all_a", "B": "all_b"})), "day")

    def exact(column):
        return F.col(column).cast("decimal(19,0)")

    share = (F.col("a") + F.col("b")) / (F.col("all_a") + F.col("all_b"))
    score = 2 * (F.col("a") * F.log(F.col("a") / (F.col("all_a") * share))
                 + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (F.col("all_b") * share))).otherwise(0.0))
    surging = both.where((F.col("all_b") > 0) & (exact("a") * exact("all_b") > exact("b") * exact("all_a")))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "word"))
    return surging.withColumn("score", score).withColumn("rank", rank).where(F.col("rank") <= n).select(
        "day", "rank", "word", F.col("a").alias("occurrences"), F.col("b").alias("earlier"), "score")


def token_metrics(records: DataFrame) -> DataFrame:
    """Per partition: records, null values, tokens and empty tokens of the word counter.

    The tokenizer keeps an empty token only at index 0, so counting it needs
    no explode.
    """
    toks = default_tokens(F.col("text"))
    return (records.select("partition", F.col("text").isNull().alias("is_null"), toks.alias("t"))
            .groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("is_null").cast("long")).alias("null_values"),
                 F.sum(F.size("t")).cast("long").alias("tokens"),
                 F.sum(F.when(F.get(F.col("t"), 0) == "", 1).otherwise(0)).cast("long").alias("empty_tokens")))


def distinct_estimate(words: DataFrame, by: tuple[str, ...] = (), lg_k: int = 16) -> DataFrame:
    """Estimated distinct words, overall or per group, from mergeable HLL sketches.

    lg_k=16 gives a relative standard error near 0.4%; lg_k=14 near 0.8%.
    """
    sketches = words.groupBy(*by).agg(F.hll_sketch_agg("word", lg_k).alias("sk"))
    return sketches.select(*by, F.hll_sketch_estimate("sk").cast("double").alias("distinct_words"))


def _frequent_items(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Misra-Gries summary of each task's words with at most ``k`` counters.

    Every word undercounts by at most n/(k+1) for the task's n words. Each
    Arrow batch is counted in Arrow; only its distinct words reach Python. A
    row with a null word carries n.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: dict[str, int] = {}
        total = 0
        for batch in batches:
            counted = pc.value_counts(batch.column(0))
            words = counted.field("values").to_pylist()
            counts = counted.field("counts").to_pylist()
            total += sum(counts)
            for w, c in zip(words, counts):
                summary[w] = summary.get(w, 0) + c
            if len(summary) > k:
                cut = heapq.nlargest(k + 1, summary.values())[-1]
                summary = {w: c - cut for w, c in summary.items() if c > cut}
        yield pa.RecordBatch.from_pydict({"word": [*summary, None], "count": [*summary.values(), total]},
                                         schema=pa.schema([("word", pa.string()), ("count", pa.int64())]))
    return run


def heavy_hitters(records: DataFrame, share: float = 0.005, k: int = 999) -> DataFrame:
    """word, count_estimate for every word holding at least ``share`` of all tokens.

    Each task keeps a bounded Misra-Gries summary; summed summaries undercount
    any word by at most N/(k+1), so words at ``share`` or more survive the
    candidate cut at share - 1/(k+1). The few candidates (at most
    1/(share - 1/(k+1)) of them, a bound that does not grow with the data) are
    broadcast and counted exactly in a second pass.
    """
    words = words_of(records, default_tokens)
    summaries = words.mapInArrow(_frequent_items(k), "word string, count long")
    merged = summaries.groupBy("word").agg(F.sum("count").alias("est"))
    # the token total, carried by the summaries' rows without a word, as a scalar subquery
    total = merged.where(F.col("word").isNull()).select("est").scalar()
    slack = 1.0 / (k + 1)
    candidates = merged.where(F.col("word").isNotNull() & (F.col("est") >= F.lit(share - slack) * total))
    exact = (words.join(F.broadcast(candidates.select("word")), "word")
             .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return (exact.where(F.col("count") >= F.lit(share) * total)
            .select("word", F.col("count").cast("double").alias("count_estimate")))
