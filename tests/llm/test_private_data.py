"""Personal data: base spans against plain patterns, and made-up numbers in context."""

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from topiclake.llm import private_data as private

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def confirmed(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
            if confirmed(kind, m.group())]


PIECES = ["a", "b.c", "@", ".", "-", " ", "+1", "(", ")", "0", "7", "255", "256", "12.3", "4111 1111 1111 1111", "x@y.z", "é", "٣",
          "4111-1111", "\n", "%", "555-0100"]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_base_spans_equal_plain_patterns(text):
    assert private.base_spans(text) == plain_spans(text)
    found = private.find_spans(text)
    assert [s[:3] for s in found if s.base] == plain_spans(text)
    assert all(0 <= s.score <= 1 for s in found)


def test_checksums():
    # Numbers published as examples for testing.
    assert private.passes_luhn("4111111111111111") and not private.passes_luhn("4111111111111112")
    assert private.passes_mod97("GB82 WEST 1234 5698 7654 32") and not private.passes_mod97("GB82 WEST 1234 5698 7654 33")


def test_nearby_words_decide():
    def further(text):
        return [(s.kind, text[s.start:s.end]) for s in private.find_spans(text) if not s.base]

    assert further("Call me: (303) 555-0100.") == [("phone", "(303) 555-0100")]
    assert further("Rows (303) 555-0100.") == [] == further("Call about order (303) 555-0100")
    assert further("Visa card 4111 1111 1111 1111 12/27") == [("card", "4111 1111 1111 1111")]
    assert further("Table 4111 1111 1111 1111 12/27") == []
    assert further("My SSN is 078-05-1120") == [("ssn", "078-05-1120")] and further("code 078-05-1120") == []
    assert further("to GB82 WEST 1234 5698 7654 32 today") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert further("phone +49 30 1234567 1200 1300 1400") == [("phone", "+49 30 1234567 1200")]
    scores = [private.find_spans(t + "10.2.3.4")[0].score for t in ("version ", "", "server ")]
    assert scores == sorted(set(scores))


def test_long_texts_take_time_in_proportion():
    began = time.monotonic()
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1.2." * 500_000, "+1" + " " * 2_000_000, "1 " * 1_000_000,
                 "A" * 2_000_000, "a@" * 1_000_000, "(12) " * 400_000):
        private.find_spans(text)
    assert time.monotonic() - began < 120


def test_documents(spark, scratch):
    texts = ["é a@b.org and 10.2.3.4", "é a@b.org and 10.2.3.4", None, "", "call 303 555-0100"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(0, texts[0], "repeated"), (None, "x", None)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{scratch}/documents.parquet")
    found = private.document_private_data(spark, scratch).collect()
    assert len(found) == len(rows)
    digest = {spans: hashlib.sha256(spans.encode()).hexdigest() for spans in ("", "email:2:9,ip:14:22")}
    for row in found:
        has = row.doc_id in (0, 1)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (has, has, 0, 0)
        assert row.base_sha256 == digest["email:2:9,ip:14:22" if has else ""]
        assert row.spans == ("email:2:9,ip:14:22" if has else "phone:5:17" if row.doc_id == 4 else "")
