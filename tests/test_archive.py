"""The archive holds every record once, whenever copies arrive, and commits follow what is stored."""

import os

import brute
from envelope import log, record
from topiclake.schemas import TOPIC_TABLES
from topiclake.streaming import apps


def test_archive_equals_the_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    expected = {(r["topic"], r["partition"], r["offset"]): r for t in TOPIC_TABLES.values()
                for r in brute.rows(f"{folder}/{t}.parquet")}
    for _ in range(2):  # a second run finds nothing new
        found = apps.archive_topics(spark, folder).collect()
        assert len(found) == len(expected)
    for r in found:
        own = expected[r.topic, r.partition, r.offset]
        headers = r.headers and [h.asDict() for h in r.headers]
        assert (r.key, r.value, r.timestampType, headers) == (own["key"], own["value"], own["timestampType"], own["headers"])
        assert r.timestamp == own["timestamp"].replace(tzinfo=None) and r.day == own["timestamp"].date()


def add_file(spark, folder, name, rows):
    """Put one file of made-up records into a topic folder."""
    staged = f"{folder}-{name}"
    log(spark, rows).coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(staged) if f.startswith("part"))
    os.rename(f"{staged}/{part}", f"{folder}/{name}.parquet")


def test_group_positions_of_whole_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    expected = {}
    for group, topics in apps.GROUPS.items():
        for topic in topics:
            for r in brute.one_per_position(brute.rows(f"{folder}/{TOPIC_TABLES[topic]}.parquet")):
                end, n = expected.get((group, topic, r["partition"]), (0, 0))
                expected[group, topic, r["partition"]] = max(end, r["offset"] + 1), n + 1
    assert {tuple(r)[:3]: tuple(r)[3:] for r in apps.stream_commits(spark, folder).collect()} == expected
