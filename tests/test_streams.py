"""Streaming jobs equal their batch counterparts, across a stop and restart.

Each topic table is cut into several files by offset ranges; the first run
sees only some files and processes them one file per micro-batch, then the
remaining files arrive and a restarted run continues from the checkpoint.
"""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from topiclake.plans import bills as bill_jobs
from topiclake.plans import  words
from topiclake.sources.topics import read_topic_stream
from topiclake.streaming import jobs as J

PIECES = 4


def stage(src: str, dest: str) -> list[str]:
    """Cut a topic table into files by offset range; return them in log order."""
    t = pq.read_table(src)
    offsets_ = t.column("offset").to_pylist()
    hi = max(offsets_) + 1
    os.makedirs(dest, exist_ok=True)
    files = []
    for i in range(PIECES):
        lo_i, hi_i = hi * i // PIECES, hi * (i + 1) // PIECES
        piece = t.filter(pc.and_(pc.greater_equal(t["offset"], lo_i), pc.less(t["offset"], hi_i)))
        path = f"{dest}/hold-{i:02d}.parquet.staged"
        pq.write_table(piece, path)
        files.append(path)
    return files


def release(files: list[str]) -> None:
    """Make staged files visible; the file source takes files oldest first."""
    for f in files:
        final = f[: -len(".staged")]
        os.rename(f, final)
        stamp = 1_700_000_000 + int(final[-10:-8]) * 60
        os.utime(final, (stamp, stamp))


def run_twice(spark, scratch, data_dir, topics_, start):
    """Stage topics, run a job on the first half of the files, restart it on all."""
    src = f"{data_dir}/sf0.001"
    staged = {t: stage(f"{src}/{n}.parquet", f"{scratch}/in/{t}") for t, n in topics_.items()}
    root = f"{scratch}/job"
    for half in (slice(0, PIECES // 2), slice(PIECES // 2, PIECES)):
        for files in staged.values():
            release(files[half])
        streams = [read_topic_stream(spark, f"{scratch}/in/{t}", "*.parquet", max_files_per_trigger=1) for t in topics_]
        J.run(start(*streams, root))
    return root, src


def test_word_count_stream(spark, scratch, data_dir):
    root, src = run_twice(spark, scratch, data_dir, {"text": "text_records"}, J.start_word_count)
    got = {r.word: r["count"] for r in J.word_count_table(spark, root).collect()}
    assert got == {r.word: r["count"] for r in words.word_count(spark, src).collect()}


def _bills(df):
    return sorted((r.person_id, r.first_name, r.last_name, r.email, [tuple(o) for o in r.orders]) for r in df.collect())


def test_bills_stream(spark, scratch, data_dir):
    root, src = run_twice(spark, scratch, data_dir, {"person": "person_records", "command": "order_records"},
                          J.start_bills)
    assert _bills(J.bills_table(spark, root)) == _bills(bill_jobs.bills(spark, src))


def test_bills_survive_a_repeated_micro_batch(spark, scratch, data_dir):
    """The first stage may write a micro-batch again after a crash; the bills stay as they are."""
    src = f"{data_dir}/sf0.001"
    streams = [read_topic_stream(spark, f"{src}/{t}_records.parque[t]") for t in ("person", "order")]
    J.run(J.start_bills(*streams, f"{scratch}/job"))
    before = _bills(J.bills_table(spark, f"{scratch}/job"))
    spark.read.parquet(f"{scratch}/job/parts").write.mode("append").parquet(f"{scratch}/job/parts")
    J.run(J.start_bills(*streams, f"{scratch}/job"))
    assert _bills(J.bills_table(spark, f"{scratch}/job")) == before == _bills(bill_jobs.bills(spark, src))


def test_order_counts_stream(spark, scratch, data_dir):
    root, src = run_twice(spark, scratch, data_dir, {"command": "order_records"}, J.start_order_counts)
    got = sorted(tuple(r) for r in J.order_counts_table(spark, root).collect())
    assert got == sorted(tuple(r) for r in bill_jobs.order_counts_by_person(spark, src).collect())


def test_order_counts_of_scattered_ids(spark, scratch):
    """Ids at both ends of the 32-bit range and beside block borders; an order moves and another is deleted."""
    from datetime import datetime, timedelta, timezone
    from topiclake.schemas import ENVELOPE
    ids = [-(1 << 31), -1, 0, 4095, 4096, (1 << 31) - 1]
    log = [(b"", b'{"id":%d,"personId":%d}' % (i, owner)) for owner in (-5, 7) for i in ids]
    log += [(b"4096", None), (b"", b'{"id":0,"personId":-5}'), (b"", b'{"id":-1}')]
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(key, value, "command", 0, n, start + timedelta(seconds=n), 0, None) for n, (key, value) in enumerate(log)]
    for part in (rows[5:], rows[:5]):
        spark.createDataFrame(part, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        J.run(J.start_order_counts(read_topic_stream(spark, f"{scratch}/in"), f"{scratch}/job"))
    assert sorted(tuple(r) for r in J.order_counts_table(spark, f"{scratch}/job").collect()) == [(-5, 1), (7, 3)]


def _state_entries(query):
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_neighbouring_bills_share_a_state_entry(spark, scratch, data_dir):
    src = f"{data_dir}/sf0.001"
    query = J.start_bills(*[read_topic_stream(spark, f"{src}/{t}_records.parque[t]") for t in ("person", "order")], scratch)
    J.run(query)
    assert _state_entries(query) < bill_jobs.bills(spark, src).count()


def test_bill_of_a_customer_with_very_many_orders(spark, scratch):
    """Time grows with the orders, not with their pairs: these would take minutes."""
    from topiclake.schemas import ENVELOPE
    n = 150_000
    orders = spark.range(n).selectExpr(
        "cast(null as binary) key", """cast(format_string('{"id":%d,"name":"n","personId":7}', id) as binary) value""",
        "'command' topic", "0 partition", "id offset", "timestamp_seconds(id) timestamp", "0 timestampType",
        "cast(null as array<struct<key: string, value: binary>>) headers")
    orders.write.parquet(f"{scratch}/command")
    person = orders.limit(1).selectExpr(
        "key", """cast('{"id":7,"firstName":"Jo"}' as binary) value""", "'person' topic", *ENVELOPE.names[3:])
    person.write.parquet(f"{scratch}/person")
    query = J.start_bills(*[read_topic_stream(spark, f"{scratch}/{t}") for t in ("person", "command")], f"{scratch}/job")
    try:
        assert query.awaitTermination(60)
    finally:
        query.stop()
    [bill] = J.bills_table(spark, f"{scratch}/job").collect()
    assert [o.id for o in bill.orders] == list(range(n))


def test_running_word_count_stream_laws(spark, scratch, data_dir):
    root, src = run_twice(spark, scratch, data_dir, {"text": "text_records"}, J.start_running_word_count)
    rows = J.running_word_count_table(spark, root).collect()
    totals = {r.word: r["count"] for r in words.word_count(spark, src).collect()}
    by_word = {}
    for r in rows:
        by_word.setdefault(r.word, []).append(r.running_count)
    assert {w: sorted(v) for w, v in by_word.items()} == {w: list(range(1, n + 1)) for w, n in totals.items()}
    per_part = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset, r.pos)):
        key = (r.partition, r.word)
        assert r.running_count > per_part.get(key, 0)
        per_part[key] = r.running_count


def test_word_count_stream_reports_observed_metrics(spark, scratch, data_dir):
    src = f"{data_dir}/sf0.001"
    staged = stage(f"{src}/text_records.parquet", f"{scratch}/in/text")
    release(staged)
    query = J.start_word_count(read_topic_stream(spark, f"{scratch}/in/text", "*.parquet"), f"{scratch}/job")
    J.run(query)
    metrics = [p["observedMetrics"]["word_count_tap"] for p in query.recentProgress
               if p.get("observedMetrics", {}).get("word_count_tap")]
    assert sum(m["records"] for m in metrics) == words.token_metrics(spark, src).groupBy().sum("records").first()[0]
    assert sum(m["tokens"] for m in metrics) == words.tokenize_default(spark, src).count()


def _plan(query, capsys):
    capsys.readouterr()
    query.explain()
    return capsys.readouterr().out.splitlines()


def test_word_count_stream_splits_each_text_once(spark, scratch, data_dir, capsys):
    query = J.start_word_count(read_topic_stream(spark, f"{data_dir}/sf0.001/text_records.parque[t]"), scratch)
    J.run(query)
    assert len([step for step in _plan(query, capsys) if "split(" in step]) == 1


def test_message_info_stream_reads_only_positions_and_values(spark, scratch, data_dir, capsys):
    query = J.start_message_info(read_topic_stream(spark, f"{data_dir}/sf0.001/message_records.parque[t]"), scratch)
    J.run(query)
    scans = [step for step in _plan(query, capsys) if "FileScan" in step]
    assert scans and not any("headers#" in step or "key#" in step for step in scans)


def test_state_of_ended_queries_is_released_early(spark, scratch, data_dir):
    interval = "spark.sql.streaming.stateStore.maintenanceInterval"
    spark.conf.unset(interval)
    for expected in ("5s", "20s"):
        J.run(J.start_word_count(read_topic_stream(spark, f"{data_dir}/sf0.001/text_records.parque[t]"), scratch))
        assert spark.conf.get(interval) == expected
        spark.conf.set(interval, "20s")  # a session's own choice stays
    spark.conf.unset(interval)


def test_bills_stream_record_by_record(spark, scratch):
    """Each record of a small log is its own file; the final bills match the log's meaning."""
    from test_tables import OWN_ID_LOG
    from topiclake.schemas import ENVELOPE
    for i, row in enumerate(OWN_ID_LOG):
        topic = row[2]
        spark.createDataFrame([row], ENVELOPE).coalesce(1).write.parquet(f"{scratch}/stage/{i:02d}")
        src = [f for f in os.listdir(f"{scratch}/stage/{i:02d}") if f.endswith(".parquet")][0]
        os.makedirs(f"{scratch}/in/{topic}", exist_ok=True)
        final = f"{scratch}/in/{topic}/rec-{i:02d}.parquet"
        os.rename(f"{scratch}/stage/{i:02d}/{src}", final)
        os.utime(final, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    persons = read_topic_stream(spark, f"{scratch}/in/person", "*.parquet", max_files_per_trigger=1)
    orders = read_topic_stream(spark, f"{scratch}/in/command", "*.parquet", max_files_per_trigger=1)
    J.run(J.start_bills(persons, orders, f"{scratch}/job"))
    got = sorted((r.person_id, r.first_name, [o.id for o in r.orders]) for r in J.bills_table(spark, f"{scratch}/job").collect())
    assert got == [(1, "Johnny", []), (2, "Jane", [10, 12])]
