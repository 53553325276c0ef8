"""Strict JSON payload checks over Spark's VARIANT type.

A payload is parsed once into a VARIANT, which keeps each value's JSON type,
so a field can be required to be a string, or an integer given as a JSON
number or as a digit string, without guessing from text. A cheaper tokenizer
pass checks that the text holds one value and nothing after it. The work is split
into successive projections so the parse runs once per row and each step
stays small enough for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MAX = 2147483647
INT32_MIN = -2147483648


def parse_value(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Add ``_v`` (the parsed object or null) and ``_reason`` to ``df``.

    ``_reason`` is null for one JSON object, else 'empty' (zero bytes),
    'malformed' (not UTF-8 JSON) or 'not_object'; it is also null for a null
    value, which callers treat per topic.
    """
    keep = keep if keep is not None else [c for c in df.columns]
    text = F.col(value).cast("string")
    trimmed = F.btrim(text, F.lit(" \t\n\r"))
    staged = df.select(
        *keep,
        # The parser stops after the first value. As the only field of an object
        # and the only element of an array, the text can have nothing after it.
        F.when(F.is_valid_utf8(text), F.try_variant_get(
            F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")).alias("_v"),
        # A JSON value starting with a brace is an object.
        trimmed.startswith("{").alias("_object"),
        (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1).alias("_closed"),
        (F.octet_length(F.col(value)) == 0).alias("_empty"),
        F.col(value).isNull().alias("_null"),
    )
    reason = (F.when(F.col("_null"), F.lit(None).cast("string"))
              .when(F.col("_empty"), F.lit("empty"))
              .when(F.col("_v").isNull() | ~F.coalesce(F.col("_closed"), F.lit(False)), F.lit("malformed"))
              .when(~F.col("_object"), F.lit("not_object")))
    return staged.select(*keep, "_null", F.when(reason.isNull(), F.col("_v")).alias("_v"), reason.alias("_reason"))


def extract_fields(df: DataFrame, strings: list[str], ints: list[str]) -> DataFrame:
    """Add, per field, ``<f>__t`` (JSON type, null if absent) and its value.

    String fields get ``<f>__s``. Integer fields get ``<f>__n``: the number
    when the field is a JSON integer or a digit string, else null.
    """
    typed = df.select("*", *[F.schema_of_variant(F.variant_get("_v", f"$.{f}", "variant")).alias(f"{f}__t")
                             for f in strings + ints])
    cols = [F.try_variant_get("_v", f"$.{f}", "string").alias(f"{f}__s") for f in strings]
    for f in ints:
        # Each is read as the type it has: converting a value costs more than parsing the record.
        for suffix, kind, name in (("s", "string", "STRING"), ("l", "bigint", "BIGINT")):
            cols.append(F.when(F.col(f"{f}__t") == name, F.try_variant_get("_v", f"$.{f}", kind)).alias(f"{f}__{suffix}"))
    raw = typed.select("*", *cols)
    nums = [_int_value(f).alias(f"{f}__n") for f in ints]
    return raw.select(*[c for c in raw.columns if not c.endswith("__l")], *nums)


def string_ok(f: str) -> Column:
    """The field is absent, null or a string."""
    t = F.col(f"{f}__t")
    return t.isNull() | t.isin("STRING", "VOID")


def int_present(f: str) -> Column:
    t = F.col(f"{f}__t")
    return t.isNotNull() & (t != "VOID")


def _int_value(f: str) -> Column:
    """The field as a 64-bit number when it is a JSON integer or a digit string."""
    t, s = F.col(f"{f}__t"), F.col(f"{f}__s")
    digits = F.regexp_like(s, F.lit(r"\A[0-9]+\z"))
    # leading zeros do not count; over-long digit strings are out of range rather than wrapped
    stripped = F.ltrim(s, F.lit("0"))
    from_text = F.when(F.length(stripped) <= 18, F.coalesce(stripped.try_cast("bigint"), F.lit(0))).otherwise(
        F.lit(1 << 62))
    return F.when(t == "BIGINT", F.col(f"{f}__l")).when((t == "STRING") & digits, from_text)


def int_ok(f: str) -> Column:
    """Absent, null, or an integer (JSON number or digit string) in 32-bit range."""
    n = F.col(f"{f}__n")
    return ~int_present(f) | F.coalesce(n.between(INT32_MIN, INT32_MAX), F.lit(False))


def int_result(f: str) -> Column:
    n = F.col(f"{f}__n")
    return F.when(n.between(INT32_MIN, INT32_MAX), n.cast("int"))
