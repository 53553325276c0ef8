"""Filter web captures by dated URL lists, as the lists stood when each page was fetched.

A list changes by dated entries that add or remove a pattern. Each pattern's
entries become intervals in which it is active. Captures are joined with the
intervals of every pattern that could cover their URL, and an interval counts if
the fetch time lies in it. A pattern is a domain, which covers its subdomains, or
a host with a path, which covers everything below that path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.llm.support import spread_join, written


def _address(url: Column) -> Column:
    """Host and path in lower case, without scheme, user, port, query and fragment."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r"^.*@|:\d*$|\.$", ""))
    return F.concat(host, F.regexp_extract(bare, r"^[^/]*(/.*?)/*$", 1))


def pattern_intervals(entries: DataFrame) -> DataFrame:
    """When each list's patterns are active: ``list``, ``pattern``, ``start``, ``stop`` (null: still).

    ``entries`` has ``list``, ``pattern``, ``action`` (``add`` or ``remove``) and
    ``at``. Rows with nulls or another action are left out. Repeated entries
    change nothing, and of entries at one time ``remove`` counts.
    """
    address = _address(F.col("pattern"))
    known = (entries.where("list is not null and at is not null and action in ('add', 'remove')")
             .select("list", address.alias("pattern"), "at", "action").where("pattern != ''")
             .groupBy("list", "pattern", "at").agg(F.max("action").alias("action")))
    order = Window.partitionBy("list", "pattern").orderBy("at")
    return (known.withColumn("stop", F.lead("at").over(order)).where("action = 'add'")
            .select("list", "pattern", F.col("at").alias("start"), "stop"))


def _candidates() -> Column:
    """Every pattern that covers an address: its domains, and its host with each leading part of the path."""
    labels = F.split(F.col("host"), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.split(F.col("address"), "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which lists cover each row of ``captures`` (``page_id``, ``url``, ``fetched_at``) at its fetch time.

    Returns ``page_id``, ``url``, ``fetched_at``, ``lists`` (sorted names, with an
    empty array if none) and ``blocked`` (whether there are any). An entry counts
    from its own time on. Null URLs and fetch times match nothing; repeated rows
    are all returned.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    visits = written(captures.where("url is not null and fetched_at is not null")
                     .select(_address(F.col("url")).alias("address"), "fetched_at").distinct(), "visits")
    known = written(pattern_intervals(entries), "intervals")
    keys = visits.withColumn("host", F.substring_index("address", "/", 1)).select(
        "address", "fetched_at", F.explode(_candidates()).alias("pattern"))
    # Keys without any entry, such as most top-level domains, go before the join.
    keys = written(keys.join(known.select("pattern").distinct(), "pattern", "left_semi"), "patterns")
    active = (F.col("start") <= F.col("fetched_at")) & (F.col("stop").isNull() | (F.col("fetched_at") < F.col("stop")))
    found = (spread_join(keys, known, "pattern").where(active)
             .groupBy("address", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    return (captures.withColumn("address", _address(F.col("url")))
            .join(written(found, "listed"), ["address", "fetched_at"], "left")
            .select("page_id", "url", "fetched_at", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
            .withColumn("blocked", F.size("lists") > 0))
