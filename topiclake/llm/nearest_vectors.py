"""Exact top-k search by inner product, as a Voronoi join.

Queries and data are grouped by the nearest of a few pivots. From each group's
size, radius and longest vector follow, for every query group, a score that its
k-th best match is sure to reach and, for every data group, a score that none of
its vectors can exceed. Data groups that cannot matter to a query group are never
sent to it. Small groups travel together and large ones are split into parts of
bounded size, so a cell of query part and data part fits in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclake.llm.support import flat_bytes, read_table, written

PIVOTS = 64
PART_ROWS = 8192
SCALE = 256


def _scaled(vectors: pa.Array) -> np.ndarray:
    """Components times ``SCALE``, rounded down, one row per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).reshape(len(vectors), -1)


def _usable(vectors: DataFrame, size: int) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == size) & finite)


def _grouped(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(at, PART_ROWS)
                vectors = _scaled(part.column("embedding"))
                squares = (vectors ** 2).sum(axis=1)
                distances = squares[:, None] - 2 * vectors @ pivots.T + (pivots ** 2).sum(axis=1)
                group = distances.argmin(axis=1)
                radius = np.sqrt(((vectors - pivots[group]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(group), pa.array(radius), pa.array(np.sqrt(squares)),
                     pa.array([v.tobytes() for v in vectors], pa.binary())],
                    ["vec_id", "group", "radius", "length", "vector"])
    return run


def needed_groups(pivots: np.ndarray, data: dict[int, tuple], queries: dict[int, tuple], k: int
                  ) -> list[tuple[int, int]]:
    """Pairs of query group and data group that may share a top-k match.

    Both summaries map a group to its number of vectors, radius and longest vector.
    """
    pairs = []
    groups = sorted(data)
    counts = np.array([data[g][0] for g in groups])
    centres = pivots[groups]
    for group, (_, radius, longest) in sorted(queries.items()):
        middle = centres @ pivots[group]
        # |<q, x> - <c, p>| <= |q - c| |p| + |q| |x - p| for pivots c and p of q and x.
        slack = radius * np.linalg.norm(centres, axis=1) + longest * np.array([data[g][1] for g in groups])
        slack += 1e-6 * (1 + np.abs(middle) + slack)
        low, high = middle - slack, middle + slack
        order = np.argsort(-low)
        # One more than k, since a query does not match itself.
        enough = np.searchsorted(np.cumsum(counts[order]), k + 1)
        sure = low[order[enough]] if enough < len(order) else -np.inf
        pairs += [(group, g) for g, h in zip(groups, high) if h >= sure]
    return pairs


def _units(counts: dict[int, int]) -> dict[int, int]:
    """Bundle small groups until they fill a part; a large group is a unit of its own."""
    units, unit, rows = {}, 0, 0
    for group in sorted(counts):
        if rows and rows + counts[group] > PART_ROWS:
            unit, rows = unit + 1, 0
        units[group] = unit
        rows += counts[group]
    return units


def best_matches(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of each query's ``k`` best matches; smaller ids win ties."""
    order = np.argsort(data_ids, kind="stable")
    data, data_ids = data[order], data_ids[order]
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at:at + 256] @ data.T
        scores[query_ids[at:at + 256, None] == data_ids] = -np.inf
        size = min(k, len(data_ids))
        edge = np.partition(scores, len(data_ids) - size, axis=1)[:, len(data_ids) - size, None]
        above, equal = scores > edge, scores == edge
        chosen = above | (equal & (equal.cumsum(axis=1) <= size - above.sum(axis=1)[:, None]))
        row, column = np.nonzero(chosen & (scores > -np.inf))
        found.append((query_ids[at + row], data_ids[column], scores[row, column]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _cell(k: int):
    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not queries.num_rows or not data.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        sides = []
        for table in (queries, data):
            values, _ = flat_bytes(table.column("vector"))
            sides += [values.view(np.float64).reshape(table.num_rows, -1), table.column("vec_id").to_numpy()]
        ids, matches, scores = best_matches(*sides, k)
        return pa.table([pa.array(ids), pa.array(matches), pa.array(scores.astype(np.int64))], names)
    return run


def nearest_vectors(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Components are multiplied by ``SCALE``
    and rounded down first, so scores are exact integers up to 2**53. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; smaller ``vec_id``
    win ties, and rows with the query's own ``vec_id`` do not count.

    Vectors that are null, hold a null or a number that is not finite, or do not
    have the commonest number of components take no part.
    """
    spark = data.sparkSession
    sides = [side.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding") for side in (data, queries)]
    sizes = sides[0].where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    size = sizes.orderBy(F.desc("count"), "size").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if size is None:
        return empty
    data, queries = (_usable(side, size["size"]) for side in sides)
    pivots = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("embedding").toArrow()
    if not pivots.num_rows:
        return empty
    pivots = _scaled(pivots.column(0).combine_chunks())
    schema = "vec_id long, group long, radius double, length double, vector binary"
    data, queries = (written(side.mapInArrow(_grouped(pivots), schema), "vectors") for side in (data, queries))
    summaries = [{r.group: (r.n, r.radius, r.length) for r in side.groupBy("group").agg(
        F.count("*").alias("n"), F.max("radius").alias("radius"), F.max("length").alias("length")).collect()}
        for side in (data, queries)]
    pairs = needed_groups(pivots, *summaries, k)
    if not pairs:
        return empty
    units = [_units({g: n for g, (n, *_) in summary.items()}) for summary in summaries]
    needed = {(units[1][q], units[0][d]) for q, d in pairs}
    sizes = [{u: -(-sum(s[g][0] for g in own if own[g] == u) // PART_ROWS) for u in set(own.values())}
             for own, s in zip(units, summaries)]

    def placed(side: DataFrame, own: int) -> DataFrame:
        """Each vector in a part of its unit, once for every part of the other side's units that need it."""
        other = 1 - own
        partners = [(g, u, sizes[own][u], pair[own], sizes[other][pair[own]]) for g, u in units[own].items()
                    for pair in needed if pair[other] == u]
        # At most PIVOTS * PIVOTS rows.
        table = F.broadcast(spark.createDataFrame(
            partners, "group long, own_unit long, own_parts long, unit long, parts long"))
        names = ["query_unit", "query_part", "data_unit", "data_part"]
        return (side.join(table, "group")
                .select("own_unit", F.pmod(F.xxhash64("vec_id"), F.col("own_parts")), "unit",
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), "vec_id", "vector")
                .toDF(*(names if own else names[2:] + names[:2]), "vec_id", "vector"))

    cell = ["query_unit", "query_part", "data_unit", "data_part"]
    found = (placed(queries, 1).groupBy(*cell).cogroup(placed(data, 0).groupBy(*cell))
             .applyInArrow(_cell(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches in ``embeddings`` for each row whose ``vec_id`` is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5)
