"""Page, archive, URL list and vector operators on small made-up rows."""

import datetime as dt
import math
import time

from topiclake.llm import nearest_vectors, page_text, url_lists, web_archive
from topiclake.llm.components import connected_components

PAGES = "page_id long, url string, html string"


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (130, 129)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 131)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_article_text_of_unmarked_pages(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li><a href='/'>Home"
            "</a></li></ul></nav>{}<footer>&copy; site</footer></body></html>")
    body = "<{0}><h1>Heading</h1><p>First &amp; longest  paragraph\nof the text.<p>Second<br>one.</{0}>"
    pages = [(i, "u", page.format(body.format("article"))) for i in range(20)]
    model = page_text.learn_pages(spark.createDataFrame(pages, PAGES))
    comments = "<div class='comments'><p>I disagree.</p></div><form>Mail <input></form>"
    tests = [(1, "u", page.format(body.format("article"))), (2, None, page.format(body.format("main") + comments)),
             (3, "u", None), (4, "u", ""), (5, "u", "<nav>Menu</nav>")]
    rows = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(tests, PAGES), model).collect()}
    text = "Heading First & longest paragraph of the text. Second one."
    assert {i: r.text for i, r in rows.items()} == {1: text, 2: text, 3: "", 4: "", 5: ""}
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_archive_round_trip_and_revisits(spark, scratch):
    pages = [(5, "http://a.example.com/x y", "<p>é</p>\r\n\r\nz"), (3, "http://b.example.com/", "<p>é</p>\r\n\r\nz"),
             (9, None, None), (2, "https://a.example.com:8080/q?x=1#f", ""), (-4, "bad[url", "only"), (None, "u", "x")]
    captures = web_archive.write_archive(spark.createDataFrame(pages, PAGES), f"{scratch}/warc")
    index = web_archive.write_index(captures, f"{scratch}/index")
    wanted = spark.createDataFrame([(u, p) for p, u, _ in pages if p is not None] + [("http://none/", 1)],
                                   "url string, page_id long")
    found = web_archive.find_captures(wanted, index, f"{scratch}/index")
    rows = {r.page_id: r for r in web_archive.read_records(found, f"{scratch}/warc").collect()}
    assert {p: (r.record_type, r.refers_to, r.payload_bytes) for p, r in rows.items()} == {
        5: ("revisit", 3, 14), 3: ("response", None, 14), 9: ("revisit", 2, 0), 2: ("response", None, 0),
        -4: ("response", None, 4)}
    assert rows[3].payload.decode() == pages[0][2] and rows[5].payload_digest == rows[3].payload_digest
    assert web_archive.capture_key("https://a.example.com:8080/q?x=1#f") == "com,example,a)/q?x=1"


def test_archives_are_read_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "TASK_BYTES", 4096)
    monkeypatch.setattr(web_archive, "TASK_LOOKUPS", 20)
    pages = spark.createDataFrame([(i, f"http://a.example.com/{i}", f"<p>{i * 7919}" * 9) for i in range(100)], PAGES)
    captures = web_archive.write_archive(pages, f"{scratch}/warc")
    index = web_archive.write_index(captures, f"{scratch}/index")
    found = web_archive.find_captures(pages, index, f"{scratch}/index")
    records = web_archive.read_records(found, f"{scratch}/warc")
    assert found.rdd.getNumPartitions() == 6 and records.rdd.getNumPartitions() > 3
    assert {r.page_id: r.payload.decode() for r in records.collect()} == {r.page_id: r.html for r in pages.collect()}


def test_lists_at_fetch_time(spark):
    def day(n):
        return dt.datetime(2026, 1, n)

    entries = [("ads", "Example.com", "add", day(5)), ("ads", "example.com", "remove", day(10)),
               ("ads", "example.com", "add", day(20)), ("bad", "www.example.com/a", "add", day(1)),
               ("bad", None, "add", day(1)), ("bad", "other.org", "odd", day(1))]
    captures = [(1, "http://x.example.com/q", day(4)), (2, "http://x.example.com/q", day(5)),
                (3, "http://x.example.com/q", day(10)), (4, "https://www.example.com:443/a/b?c#d", day(25)),
                (5, "http://notexample.com/", day(25)), (6, None, day(6)), (7, "http://www.example.com/ab", day(2)),
                (2, "http://x.example.com/q", day(5)), (8, "http://example.com", None)]
    rows = url_lists.filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, pattern string, action string, at timestamp")).collect()
    assert len(rows) == len(captures)
    assert {r.page_id: r.lists for r in rows} == {1: [], 2: ["ads"], 3: [], 4: ["ads", "bad"], 5: [], 6: [], 7: [], 8: []}
    assert all(r.blocked == bool(r.lists) for r in rows)


def test_top_k_equals_all_pairs(spark):
    vectors = {i: [math.sin(i * 3 + k) * (1 + i % 4) for k in range(6)] for i in range(300)}
    vectors.update({i: vectors[0] for i in range(300, 330)})
    rows = [*vectors.items(), (900, None), (901, [1.0, None, 0, 0, 0, 0]), (902, [math.nan] * 6), (903, [1.0])]
    data = spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v]) for i, v in rows],
                                 "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(data, data.where("vec_id % 10 = 0"), 5)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in range(0, 330, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert nearest_vectors.nearest_vectors(data.limit(0), data, 5).count() == 0


def test_heads_left_open_and_formulas():
    def texts(html):
        return [block.text() for block in page_text.blocks_of(html)]

    assert texts("<head><title>T</title><meta charset=utf-8><style>p {}</style><p>First<p>Second") == ["First", "Second"]
    assert texts("<html><head><title>T</title> Only text") == ["Only text"]
    assert texts("<head><noscript><img></noscript><script>x</script></head><p>One") == ["One"]
    assert texts("<p>Let <math><semantics><mi>x</mi><annotation>\\x</annotation></semantics></math> be") == ["Let x be"]


def test_elements_whose_end_is_left_out():
    def paths(html):
        return [(block.text(), "/".join(block.path)) for block in page_text.blocks_of(html)]

    assert paths("<ul><li>a<li>b<ul><li>c<li>d</ul><li>e</ul>f") == [
        ("a", "ul/li"), ("b", "ul/li"), ("c", "ul/li/ul/li"), ("d", "ul/li/ul/li"), ("e", "ul/li"), ("f", "")]
    assert paths("<table><tr><td>a<td>b<table><tr><td>c<tr><th>d</table><tr><td>e</table>f") == [
        ("a", "table/tr/td"), ("b", "table/tr/td"), ("c", "table/tr/td/table/tr/td"), ("d", "table/tr/td/table/tr/th"),
        ("e", "table/tr/td"), ("f", "")]
    assert paths("<dl><dt>a<dd><p>b<dt>c</dl>") == [("a", "dl/dt"), ("b", "dl/dd/p"), ("c", "dl/dt")]
    assert paths("<ul><li><div>a<li>b</ul>") == [("a", "ul/li/div"), ("b", "ul/li")]


def test_long_and_deep_pages_take_time_in_proportion():
    began = time.monotonic()
    for html in ("<ul>" + "<li>open item" * 100_000, "<div>deep" * 100_000, "<table>" + "<tr><td>x<td>y" * 50_000):
        assert len(page_text.blocks_of(html)) == 100_000
    assert time.monotonic() - began < 60
