"""More jobs compared with plain-Python models over whole test tables."""

import json
from collections import Counter, defaultdict

import pytest

import brute as B
from topiclake.plans import bills, topics, words

SETS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=SETS)
def tdir(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(tdir, name):
    return B.rows(f"{tdir}/{name}.parquet")


def _naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def _by_key(tdir):
    p = B.latest_by_key(_rows(tdir, "person_records"), B.decode_person)
    o = B.latest_by_key(_rows(tdir, "order_records"), B.decode_order)
    return p, o


def _ids(tdir):
    return (B.latest_by_id(_rows(tdir, "person_records"), B.decode_person),
            B.latest_by_id(_rows(tdir, "order_records"), B.decode_order))


def test_person_order_views(spark, tdir):
    persons, orders = _ids(tdir)
    owned = defaultdict(list)
    for oid, f in orders.items():
        if f["personId"] is not None:
            owned[f["personId"]].append(oid)
    exp = set()
    for pid in persons:
        for oid in owned.get(pid, []):
            exp.add((pid, oid, orders[oid]["name"], orders[oid]["description"]))
        if not owned.get(pid):
            exp.add((pid, None, None, None))
    assert {tuple(r) for r in bills.person_orders(spark, tdir).collect()} == exp
    assert {r.person_id for r in bills.persons_without_orders(spark, tdir).collect()} == \
        {pid for pid in persons if not owned.get(pid)}
    exp_orphans = {oid: (f["personId"], "no_owner" if f["personId"] is None else "unknown_person")
                   for oid, f in orders.items() if f["personId"] is None or f["personId"] not in persons}
    assert {r.order_id: (r.person_id, r.reason) for r in bills.orphan_orders(spark, tdir).collect()} == exp_orphans
    assert {r.person_id: r.orders for r in bills.order_counts_by_person(spark, tdir).collect()} == \
        {pid: len(v) for pid, v in owned.items()}


def test_person_versions(spark, tdir):
    recs = B.one_per_position(_rows(tdir, "person_records"))
    per_id = defaultdict(list)
    for r in recs:
        kind, f = B.decode_person(r["value"])
        if kind == "bad":
            continue
        pid = f["id"] if kind == "upsert" else B.key_id(r["key"])
        if pid is not None:
            per_id[pid].append(((r["timestamp"], r["partition"], r["offset"]), kind, f))
    exp = {}
    for pid, items in per_id.items():
        items.sort(key=lambda x: x[0])
        for i, (order, kind, f) in enumerate(items):
            if kind == "upsert":
                nxt = items[i + 1][0][0] if i + 1 < len(items) else None
                exp[(order[1], order[2])] = (pid, f["firstName"], f["lastName"], f["email"], _naive(order[0]), _naive(nxt))
    got = {(r.partition, r.offset): (r.person_id, r.first_name, r.last_name, r.email, r.valid_from, r.valid_to)
           for r in bills.person_versions(spark, tdir).collect()}
    assert got == exp


def test_compact_log(spark, tdir):
    exp = {}
    for topic, name in (("person", "person_records"), ("command", "order_records")):
        best = {}
        for r in _rows(tdir, name):
            if r["key"] is None:
                continue
            k = bytes(r["key"])
            if k not in best or (r["offset"], r["partition"]) > (best[k]["offset"], best[k]["partition"]):
                best[k] = r
        for k, r in best.items():
            exp[(topic, k.decode("utf-8", "replace"))] = (r["partition"], r["offset"], _naive(r["timestamp"]),
                                                          None if r["value"] is None else bytes(r["value"]))
    got = {(r.topic, r.key): (r.partition, r.offset, r.timestamp, None if r.value is None else bytes(r.value))
           for r in topics.compact_log(spark, tdir).collect()}
    assert got == exp


def test_census_and_headers(spark, tdir):
    exp = Counter()
    for topic, name in (("object", "message_records"), ("person", "person_records"), ("command", "order_records")):
        for r in B.one_per_position(_rows(tdir, name)):
            if r["value"] is None:
                continue
            try:
                o = json.loads(bytes(r["value"]).decode("utf-8"))
            except (UnicodeDecodeError, ValueError):
                continue
            if isinstance(o, dict):
                for f in o:
                    exp[(topic, f)] += 1
    got = {(r.topic, r.field): r.records for r in topics.json_field_census(spark, tdir).collect()}
    assert got == dict(exp)


def test_hot_keys(spark, tdir):
    exp = {}
    for name in ("text_records", "simple_records", "message_records", "person_records", "order_records"):
        recs = B.one_per_position(_rows(tdir, name))
        c = Counter(None if r["key"] is None else B.text(r["key"]) for r in recs)
        for k, n in c.items():
            if n >= 0.01 * len(recs):
                exp[(recs[0]["topic"], k)] = (n, n / len(recs))
    got = {(r.topic, r.key): (r.records, r.share) for r in topics.hot_keys(spark, tdir).collect()}
    assert got.keys() == exp.keys()
    assert all(got[k][0] == exp[k][0] and abs(got[k][1] - exp[k][1]) < 1e-12 for k in exp)


def test_bill_topic_compacts_to_table(spark, tdir):
    from topiclake.plans._io import output_dir
    table = {r.person_id for r in bills.bills(spark, tdir).collect()}
    published = spark.read.parquet(output_dir(spark, "bills", tdir) + "/bill").collect()
    live_keys = {int(r.key) for r in published if r.value is not None}
    dead_keys = {int(r.key) for r in published if r.value is None}
    assert live_keys == table and not (live_keys & dead_keys)
    persons = B.latest_by_id(_rows(tdir, "person_records"), B.decode_person)
    assert table == set(persons)


def test_order_owner_changes_exact(spark, tdir):
    per_order = defaultdict(list)
    for r in B.one_per_position(_rows(tdir, "order_records")):
        kind, f = B.decode_order(r["value"])
        if kind == "bad":
            continue
        oid = f["id"] if kind == "upsert" else B.key_id(r["key"])
        if oid is not None:
            owner = f["personId"] if kind == "upsert" else None
            per_order[oid].append(((r["timestamp"], r["partition"], r["offset"]), owner))
    exp = set()
    for oid, items in per_order.items():
        prev = None
        for (ts, p, o), owner in sorted(items, key=lambda x: x[0]):
            if owner != prev:
                if prev is not None:
                    exp.add((oid, p, o, prev, -1))
                if owner is not None:
                    exp.add((oid, p, o, owner, 1))
            prev = owner
    got = {tuple(r) for r in bills.order_owner_changes(spark, tdir).collect()}
    assert got == exp


def test_hourly_changelog_exact(spark, tdir):
    per_hour = Counter()
    for r in B.one_per_position(_rows(tdir, "text_records")):
        hour = _naive(r["timestamp"]).replace(minute=0, second=0, microsecond=0)
        for t in B.default_tokens(B.text(r["value"])):
            per_hour[(t, hour)] += 1
    exp, running = {}, Counter()
    for (word, hour), n in sorted(per_hour.items(), key=lambda kv: kv[0][1]):
        running[word] += n
        exp[(word, hour)] = running[word]
    got = {(r.word, r.hour): r["count"] for r in words.word_count_hourly_changelog(spark, tdir).collect()}
    assert got == exp
