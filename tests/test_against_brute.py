"""Jobs compared with plain-Python models over whole test tables."""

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


@pytest.mark.parametrize("job,tok", [(words.word_count, B.default_tokens), (words.word_count_space, B.space_tokens),
                                     (words.word_count_unicode, B.unicode_tokens)])
def test_word_counts(spark, tdir, job, tok):
    got = {r.word: r["count"] for r in job(spark, tdir).collect()}
    assert got == B.word_count(_rows(tdir, "text_records"), tok)


def test_word_count_law(spark, tdir):
    counts = words.word_count(spark, tdir)
    toks = words.tokenize_default(spark, tdir)
    assert counts.groupBy().sum("count").first()[0] == toks.count()


def test_running_word_count(spark, tdir):
    occ = []
    for r in B.one_per_position(_rows(tdir, "text_records")):
        for i, t in enumerate(B.default_tokens(B.text(r["value"]))):
            occ.append(((r["timestamp"], r["partition"], r["offset"], i), t))
    occ.sort(key=lambda x: x[0])
    seen, exp = Counter(), {}
    for (_, p, o, i), t in occ:
        seen[t] += 1
        exp[(p, o, i)] = (t, seen[t])
    got = {(r.partition, r.offset, r.pos): (r.word, r.running_count) for r in words.running_word_count(spark, tdir).collect()}
    assert got == exp


def test_top_words(spark, tdir):
    c = B.word_count(_rows(tdir, "text_records"))
    exp = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.word, r["count"]) for r in words.top_words(spark, tdir).orderBy("rank").collect()]
    assert got == exp


def test_hourly_changelog_ends_at_total(spark, tdir):
    c = B.word_count(_rows(tdir, "text_records"))
    got = words.word_count_hourly_changelog(spark, tdir).collect()
    last = {}
    for r in sorted(got, key=lambda r: r.hour):
        assert r["count"] >= last.get(r.word, 0)
        last[r.word] = r["count"]
    assert last == c


def test_order_owner_changes_law(spark, tdir):
    sums = Counter()
    for r in bills.order_owner_changes(spark, tdir).collect():
        sums[(r.order_id, r.person_id)] += r.sign
    live = B.latest_by_id(_rows(tdir, "order_records"), B.decode_order)
    assert {k: v for k, v in sums.items() if v} == {(i, f["personId"]): 1 for i, f in live.items() if f["personId"] is not None}


def test_out_of_order(spark, tdir):
    exp = {}
    for t in ("text_records", "simple_records", "message_records", "person_records", "order_records"):
        parts = defaultdict(list)
        for r in B.one_per_position(_rows(tdir, t)):
            parts[r["partition"]].append(r)
        for p, rs in parts.items():
            top = None
            for r in sorted(rs, key=lambda r: r["offset"]):
                if top is not None and r["timestamp"] < top:
                    exp[(r["topic"], p, r["offset"])] = int((top - r["timestamp"]).total_seconds() * 1e6)
                top = r["timestamp"] if top is None else max(top, r["timestamp"])
    got = {(r.topic, r.partition, r.offset): r.behind_us for r in topics.out_of_order_records(spark, tdir).collect()}
    assert got == exp


def test_quarantine_reasons(spark, tdir):
    exp = {}
    for topic, name, dec in [("object", "message_records", None), ("person", "person_records", B.decode_person),
                             ("command", "order_records", B.decode_order)]:
        for r in B.one_per_position(_rows(tdir, name)):
            if dec is None:
                kind, why = ("bad", "null_value") if r["value"] is None else B.decode(r["value"], ["message", "author"], [], None)
            else:
                kind, why = dec(r["value"])
            if kind == "bad":
                exp[(topic, r["partition"], r["offset"])] = why
    got = {(r.topic, r.partition, r.offset): r.reason for r in topics.quarantine_bad_records(spark, tdir).collect()}
    assert got == exp


def test_approx_distinct(spark, tdir):
    exact = len(B.word_count(_rows(tdir, "text_records")))
    est = words.approx_distinct_words(spark, tdir).first().distinct_words
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters(spark, tdir):
    c = B.word_count(_rows(tdir, "text_records"))
    n = sum(c.values())
    got = {r.word: r.count_estimate for r in words.approx_top_words(spark, tdir).collect()}
    assert {w for w, k in c.items() if k >= 0.005 * n} <= set(got)
    assert all(c[w] >= 0.0025 * n and abs(v - c[w]) <= 0.02 * c[w] for w, v in got.items())
