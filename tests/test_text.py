import pytest
from pyspark.sql import functions as F

from topiclake.functions.text import default_tokens, space_tokens, unicode_tokens, utf16_length
from topiclake.sources.topics import utf8_text

# (input, default tokenizer, space tokenizer, unicode tokenizer)
CASES = [
    ("", [""], [""], []),
    (" ", [], [], []),
    ("...", [], ["..."], []),
    (" a", ["", "a"], ["", "a"], ["a"]),
    ("A.", ["a"], ["A."], ["A"]),
    ("a  b ", ["a", "b"], ["a", "", "b"], ["a", "b"]),
    ("a\nb", ["a", "b"], ["a\nb"], ["a", "b"]),
    ("a_b 42", ["a_b", "42"], ["a_b", "42"], ["a_b", "42"]),
    ("l'eau", ["l", "eau"], ["l'eau"], ["l", "eau"]),
    ("être traité", ["", "tre", "trait"], ["être", "traité"], ["être", "traité"]),
    ("😀 ok", ["", "ok"], ["😀", "ok"], ["ok"]),
    ("İx", ["i", "x"], ["İx"], ["İx"]),
    ("\tab", ["", "ab"], ["\tab"], ["ab"]),
    (None, [], [], []),
]


@pytest.fixture(scope="module")
def tokens(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    rows = df.select("i", default_tokens(F.col("t")).alias("d"), space_tokens(F.col("t")).alias("s"),
                     unicode_tokens(F.col("t")).alias("u")).orderBy("i").collect()
    return rows


@pytest.mark.parametrize("idx", range(len(CASES)))
def test_tokenizers(tokens, idx):
    text, d, s, u = CASES[idx]
    row = tokens[idx]
    assert row.d == d, text
    assert row.s == s, text
    assert row.u == u, text


def test_long_sentence_counts(spark):
    text = "Hello World, ceci est un message qui doit être traité par un compteur de mots"
    df = spark.createDataFrame([(text,)], "t string")
    words = [r.w for r in df.select(F.explode(default_tokens(F.col("t"))).alias("w")).collect()]
    assert len(words) == 15  # 14 distinct words, "un" twice
    assert words.count("un") == 2
    assert "tre" in words and "trait" in words


@pytest.mark.parametrize("text,size", [
    ("Hello World, ceci est un message de type MessageInfo", 52),
    ("être traité", 11),
    ("😀 ok", 5),
    ("", 0),
    (None, None),
])
def test_utf16_length(spark, text, size):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(utf16_length(F.col("t")).alias("n")).first().n == size


@pytest.mark.parametrize("raw", [b"abc", b"\xff\xfeab", b"a\xe2\x82", b"\xf0\x9f\x98", b"a\xc0\xafb", b"\xed\xa0\x80x"])
def test_invalid_utf8_replaced_per_maximal_subpart(spark, raw):
    df = spark.createDataFrame([(bytearray(raw),)], "b binary")
    assert df.select(utf8_text(F.col("b")).alias("s")).first().s == raw.decode("utf-8", "replace")
