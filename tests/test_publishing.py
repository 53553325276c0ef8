"""Published topics are read back whole, keep keys together and do not grow when a job is repeated."""

from collections import defaultdict

import brute
import pytest
from envelope import log, record

from topiclake.operators.numbering import number_rows
from topiclake.plans import bills, migration, words
from topiclake.plans._io import output_dir
from topiclake.sources.publishing import latest_values, publish_table, read_published
from topiclake.sources.topics import one_per_position, read_topic


def stored(spark, path):
    """All rows of a topic as any reader sees them, checked for places of their own and keys in one partition."""
    rows = read_topic(spark, path).collect()
    assert all(r.partition is not None and r.offset is not None and r.timestamp is not None for r in rows)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows) == one_per_position(read_topic(spark, path), "key").count()
    places = defaultdict(set)
    for r in rows:
        places[r.key].add(r.partition)
    assert all(len(p) == 1 for k, p in places.items() if k is not None)
    return rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("job, name, path", [
    (words.word_count, "words", "words"), (bills.bills, "bills", "bill"),
    
    ])
def test_topics_are_read_back_whole(spark, folder, job, name, path):
    result = job(spark, folder).count()
    rows = stored(spark, f"{output_dir(spark, name, folder)}/{path}")
    assert sum(r.value is not None for r in rows) == result or path == "simple" and len(rows) == result
    job(spark, folder)
    assert len(stored(spark, f"{output_dir(spark, name, folder)}/{path}")) == len(rows)


def test_tables_publish_changes_only(spark, scratch):
    def publish(rows):
        publish_table(spark.createDataFrame(rows, "key string, value string"), "t", f"{scratch}/t", partitions=3)
        return len(stored(spark, f"{scratch}/t"))

    assert publish([("a", "1"), ("b", "2"), ("gone", None)]) == 3
    assert publish([("a", "1"), ("b", "2"), ("gone", None)]) == 3
    assert publish([("a", "3"), ("c", "")]) == 6
    assert {bytes(r.key): r.value and bytes(r.value) for r in latest_values(read_published(spark, f"{scratch}/t")).collect()} == {
        b"a": b"3", b"b": None, b"c": b"" or bytearray(), b"gone": None}
    assert publish([]) == 8


def test_rows_are_numbered_across_blocks(spark):
    rows = spark.range(500).selectExpr("id % 3 as g", "(id * 7919) % 500 as v").selectExpr("*", "v div 50 as b")
    found = number_rows(rows, ["g"], ["b"], ["v"], "n").collect()
    for g in range(3):
        own = sorted((r.v, r.n) for r in found if r.g == g)
        assert [n for _, n in own] == list(range(len(own)))


def test_rekeyed_topics(spark, folder):
    sources = {"person": ("person_records", brute.decode_person), "command": ("order_records", brute.decode_order)}
    expected = {}
    for topic, (name, decode) in sources.items():
        for r in brute.one_per_position(brute.rows(f"{folder}/{name}.parquet")):
            kind, f = decode(r["value"])
            i = f["id"] if kind == "upsert" else brute.key_id(r["key"]) if kind == "tombstone" else None
            if i is not None:
                expected[topic, r["partition"], r["offset"]] = str(i), r["value"], r["timestamp"]
    found = migration.rekey_topics(spark, folder).collect()
    assert {(r.topic, r.source_partition, r.source_offset): (r.key, r.value) for r in found} == {
        k: v[:2] for k, v in expected.items()} and len(found) == len(expected)
    order = defaultdict(list)
    for r in found:
        at = (r.topic, r.source_partition, r.source_offset)
        order[r.topic, r.key].append((r.offset, (expected[at][2], *at[1:])))
    assert all([x for _, x in sorted(own)] == sorted(x for _, x in own) for own in order.values())
    for topic in sources:
        stored(spark, f"{output_dir(spark, 'rekey-topics', folder)}/{topic}")
    assert migration.rekey_topics(spark, folder).count() == len(found)


def test_migrated_topics_and_groups(spark, folder):
    found = migration.migrate_topics(spark, folder, block=1000).collect()
    parts = defaultdict(dict)
    for name in ("text", "simple", "message", "person", "order"):
        for r in brute.rows(f"{folder}/{name}_records.parquet"):
            parts[r["topic"], r["partition"]][r["offset"]] = r["key"], r["value"]
    expected = {(*part, n, old): own[old] for part, own in parts.items() for n, old in enumerate(sorted(own))}
    assert {(r.topic, r.partition, r.offset, r.source_offset): (r.key, r.value) for r in found} == expected
    assert len(found) == len(expected)
    old_commits = brute.rows(f"{folder}/group_commits.parquet")
    moved = {(r.group_id, r.topic, r.partition): r.committed_offset for r in spark.read.parquet(
        output_dir(spark, "migrate-topics", folder) + "/group_commits").collect()}
    assert moved == {(g, *part): sum(o < end for o in parts[part]) for g in {c["group_id"] for c in old_commits}
                     for part, end in brute.positions(old_commits, g).items()}


def test_odd_keys(spark, scratch):
    """Made-up records whose key or id is missing are set aside."""
    log(spark, [record("person", 0, None, None), record("person", 1, "007", None), record("person", 2, "x", {"id": "5"}),
                record("person", 3, "5", "{")]).write.parquet(f"{scratch}/person_records.parquet")
    log(spark, []).write.parquet(f"{scratch}/order_records.parquet")
    assert {(r.source_offset, r.key) for r in migration.rekey_topics(spark, scratch).collect()} == {(1, "7"), (2, "5")}
    aside = spark.read.parquet(output_dir(spark, "rekey-topics", scratch) + "/set-aside/person").collect()
    assert {(r.source_offset, r.reason is None) for r in aside} == {(0, False), (3, False)}


def test_numbering_shuffles_whole_rows_once(spark):
    """Copies count once, null blocks come first, and what rows carry moves through one shuffle, however large the tables."""
    from topiclake.operators.numbering import number_rows
    rows = spark.createDataFrame([("a", None, 5, "x"), ("a", 1, 2, "y"), ("a", 1, 2, "y"), ("a", 1, 3, "z"), ("b", 1, 1, "w")],
                                 "topic string, block int, place int, carried string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        numbered = number_rows(rows, ["topic"], ["block"], ["place"], "number", copies=True)
        assert sorted((r.topic, r.number, r.carried) for r in numbered.collect()) == [
            ("a", 0, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 0, "w")]
        plan = spark._jvm.PythonSQLUtils.explainString(numbered._jdf.queryExecution(), "formatted")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len([step for step in plan.split("\n\n") if ") Exchange" in step and "Input" in step and "carried#" in step]) == 1
