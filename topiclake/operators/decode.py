"""Decoding JSON topics with fixed schemas.

Each decoder keeps the record's position and adds ``kind`` ('upsert',
'tombstone' or 'bad'; messages get ``valid``), ``reason`` for bad records and
the typed payload fields. Fields match by exact, case-sensitive name and
unknown fields are ignored. A bad record never acts as a delete: only a null
value is a tombstone, while an empty value is bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake.functions.jsonfields import (
    INT32_MAX, INT32_MIN, extract_fields, int_ok, int_present, int_result, parse_value, string_ok)
from topiclake.sources.topics import utf8_text



def _emit(df: DataFrame, meta: list[str], outputs: list[Column]) -> DataFrame:
    """Project the decoded fields through a one-row generator.

    Filters on a decoded field cannot move below a generator, so a later
    ``where(kind != 'bad')`` runs on the decoded value instead of being
    pushed down into, and repeating, the JSON parse.
    """
    return df.select(*meta, F.inline(F.array(F.struct(*outputs))))


def _prepare(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Keep every column but the value (the key decoded as text), plus the value."""
    meta = [c for c in df.columns if c != "value"]
    cols = [utf8_text(F.col(c)).alias(c) if c == "key" else F.col(c) for c in meta]
    return df.select(*cols, "value"), meta


def decode_messages(df: DataFrame) -> DataFrame:
    """Chat messages ``{"message": string, "author": string}``.

    valid is true for one JSON object whose message and author are strings,
    null or absent. A null value is bad here ('null_value').
    """
    base, meta = _prepare(df)
    parsed = extract_fields(parse_value(base, keep=meta), ["message", "author"], [])
    reason = (F.when(F.col("_null"), F.lit("null_value"))
              .when(F.col("_reason").isNotNull(), F.col("_reason"))
              .when(~(string_ok("message") & string_ok("author")), F.lit("bad_field")))
    staged = parsed.select(*meta, "message__s", "author__s", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return _emit(staged, meta, [valid.alias("valid"),
                                F.when(valid, F.col("message__s")).alias("message"),
                                F.when(valid, F.col("author__s")).alias("author"), F.col("reason")])


def _finish(parsed: DataFrame, meta: list[str], fields_ok: Column, outputs: list[tuple[Column, str]]) -> DataFrame:
    reason = (F.when(F.col("_null"), F.lit(None).cast("string"))
              .when(F.col("_reason").isNotNull(), F.col("_reason"))
              .when(~fields_ok, F.lit("bad_field")))
    staged = parsed.select("*", reason.alias("reason"))
    kind = (F.when(F.col("_null"), F.lit("tombstone"))
            .when(F.col("reason").isNull(), F.lit("upsert"))
            .otherwise(F.lit("bad")))
    up = kind == "upsert"
    return _emit(staged, meta, [kind.alias("kind"), F.col("reason"),
                                *[F.when(up, c).alias(n) for c, n in outputs]])


def decode_persons(df: DataFrame) -> DataFrame:
    """Customer upserts ``{"id", "firstName", "lastName", "email"}`` and tombstones.

    An upsert needs an id that is a JSON integer or a digit string in 32-bit
    range; the name and email fields must be strings, null or absent.
    """
    base, meta = _prepare(df)
    parsed = extract_fields(parse_value(base, keep=meta), ["firstName", "lastName", "email"], ["id"])
    ok = int_present("id") & int_ok("id") & string_ok("firstName") & string_ok("lastName") & string_ok("email")
    return _finish(parsed, meta, ok, [
        (int_result("id"), "person_id"), (F.col("firstName__s"), "first_name"),
        (F.col("lastName__s"), "last_name"), (F.col("email__s"), "email")])


def decode_orders(df: DataFrame) -> DataFrame:
    """Orders from their published shape to the processed one.

    ``{"id", "name", "description", "idPerson", "personId"}``: id required as
    a JSON integer or digit string in 32-bit range, personId absent, null or
    such an integer, name and description strings, null or absent. The legacy
    idPerson reference is ignored.
    """
    base, meta = _prepare(df)
    parsed = extract_fields(parse_value(base, keep=meta), ["name", "description"], ["id", "personId"])
    ok = (int_present("id") & int_ok("id") & int_ok("personId")
          & string_ok("name") & string_ok("description"))
    return _finish(parsed, meta, ok, [
        (int_result("id"), "order_id"), (F.col("name__s"), "name"),
        (F.col("description__s"), "description"), (int_result("personId"), "person_id")])


def key_as_id(key_text: Column) -> Column:
    """A record key holding a 32-bit id as decimal text, as an int; null otherwise.

    A minus sign and any number of leading zeros are fine.
    """
    digits = F.regexp_extract(key_text, r"\A-?0*([0-9]{1,10})\z", 1)
    as_long = F.when(digits != "", digits.try_cast("bigint"))
    signed = F.when(key_text.startswith("-"), -as_long).otherwise(as_long)
    return F.when(signed.between(INT32_MIN, INT32_MAX), signed.cast("int"))


def json_fields(df: DataFrame) -> DataFrame:
    """Top-level field names of each value that is one JSON object (exact spelling).

    The names come from the parsed VARIANT read as a map, so the JSON text is
    parsed once.
    """
    meta = [c for c in ("topic", "partition", "offset") if c in df.columns]
    parsed = parse_value(df.select(*meta, "value"), keep=meta)
    keys = F.map_keys(F.try_variant_get("_v", "$", "map<string,variant>"))
    return parsed.select(*meta, keys.alias("fields"))
