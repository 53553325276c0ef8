"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.support import written


def _is_settled(links: DataFrame) -> bool:
    """Whether every node hangs on a single root, and no root on anything."""
    ends = links.select("node", F.lit(1).alias("hangs")).union(links.select("root", F.lit(0)))
    seen = ends.groupBy("node").agg(F.sum("hangs").alias("roots"), F.min("hangs").alias("least"))
    return seen.where("roots > 1 or (roots = 1 and least = 0)").count() == 0


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from each of its nodes to the smallest that they reach."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.get(node, node)) != node:
            above[node] = above.get(up, up)
            node = up
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            a, b = top(a), top(b)
            if a != b:
                above[max(a, b)] = min(a, b)
    nodes = list(above)
    for at in range(0, len(nodes), 100_000):
        part = nodes[at:at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array([top(n) for n in part], pa.int64())],
                                         ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node (``node``) with the smallest node it can reach (``root``).

    ``links`` has two bigint columns ``a`` and ``b``; repeated links, links of a
    node to itself, nulls and either direction are fine. Nodes that are their
    own smallest are not listed, so an empty result means no links.

    Each step first contracts the links within every task's input, whose size
    Spark bounds. It then hangs every node's larger neighbours, and after that
    its smaller ones, on the smallest node in sight. That halves distances, so
    the number of steps grows with the logarithm of the longest chain. Nothing
    is collected.
    """
    # Links that a task already implies by others need not be written.
    links = written(links.where("a != b").select("a", "b").mapInArrow(_contract, "node long, root long"), "links")
    while True:
        links = links.mapInArrow(_contract, "node long, root long")
        both = links.union(links.select("root", "node")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        hung = (both.where("other > node").join(nearest, "node")
                .select(F.col("other").alias("node"), F.least("node", "least").alias("other")))
        nearest = hung.groupBy("node").agg(F.min("other").alias("root"))
        moved = (hung.join(nearest, "node").where("other != root")
                 .select(F.col("other").alias("node"), "root"))
        links = written(nearest.union(moved).distinct(), "links")
        if _is_settled(links):
            return links
