import pytest
from pyspark.sql import functions as F

from envelope import log, record
from topiclake.operators.decode import decode_messages, decode_orders, decode_persons, key_as_id

# Raw order values, made up for the test (some deliberately broken), and the expected (kind, reason, order_id, name, description, person_id).
ORDER_CASES = [
    ('{"id":"1","name":"P","idPerson":"x","personId":1}', ("upsert", None, 1, "P", None, 1)),
    ('{"id":1,"name":"P"}', ("upsert", None, 1, "P", None, None)),
    ('{"ID":1}', ("bad", "bad_field", None, None, None, None)),
    ('{"id":"abc"}', ("bad", "bad_field", None, None, None, None)),
    ('{bad', ("bad", "malformed", None, None, None, None)),
    ("", ("bad", "empty", None, None, None, None)),
    (None, ("tombstone", None, None, None, None, None)),
    ('[{"id":1}]', ("bad", "not_object", None, None, None, None)),
    ('{"id":1.5}', ("bad", "bad_field", None, None, None, None)),
    ('{"id":2147483648}', ("bad", "bad_field", None, None, None, None)),
    ('{"id":"2147483647","personId":"7"}', ("upsert", None, 2147483647, None, None, 7)),
    ('{"id":5,"personId":"P-7"}', ("bad", "bad_field", None, None, None, None)),
    ('{"id":5,"name":3}', ("bad", "bad_field", None, None, None, None)),
    ('{"id":5,"qty":2,"personId":null}', ("upsert", None, 5, None, None, None)),
    ('{"id":"12\\n"}', ("bad", "bad_field", None, None, None, None)),
    ('{"id":5} trailing', ("bad", "malformed", None, None, None, None)),
    ('{"id":5}}', ("bad", "malformed", None, None, None, None)),
    ('{"id":5} {"id":6}', ("bad", "malformed", None, None, None, None)),
    ('{"id":5},{"id":6}', ("bad", "malformed", None, None, None, None)),
    ('{"id":5,"name":"a}b]"}', ("upsert", None, 5, "a}b]", None, None)),
    ('{"id":"0000000000000000000042"}', ("upsert", None, 42, None, None, None)),
    ('{"id":"000"}', ("upsert", None, 0, None, None, None)),
    ('{"id":"99999999999999999999999"}', ("bad", "bad_field", None, None, None, None)),
    (' \n{"id":-3}\t', ("upsert", None, -3, None, None, None)),
    ('{"id":5}]', ("bad", "malformed", None, None, None, None)),
    ('{"id":5}] junk', ("bad", "malformed", None, None, None, None)),
    ('[1] x', ("bad", "malformed", None, None, None, None)),
    ('12 34', ("bad", "malformed", None, None, None, None)),
    ('1, "v": {"id":5}', ("bad", "malformed", None, None, None, None)),
    ('12', ("bad", "not_object", None, None, None, None)),
    ('null', ("bad", "not_object", None, None, None, None)),
    ('{"id":1,"id":2}', ("upsert", None, 2, None, None, None)),
    (b'{"id":5,"name":"\xff"}', ("bad", "malformed", None, None, None, None)),
]


@pytest.mark.parametrize("raw,expected", ORDER_CASES)
def test_decode_order(spark, raw, expected):
    df = log(spark, [record("command", 0, None, raw)])
    r = decode_orders(df).first()
    assert (r.kind, r.reason, r.order_id, r.name, r.description, r.person_id) == expected


def test_decode_person_fields(spark):
    df = log(spark, [
        record("person", 0, "1", {"id": 1, "firstName": "John", "lastName": "Doe", "email": "john.doe@email.com"}),
        record("person", 1, None, {"id": "2", "firstName": " JANE ", "phone": "x"}),
        record("person", 2, "3", None),
        record("person", 3, "4", {"id": 4, "email": 5}),
    ])
    rows = {r.offset: r for r in decode_persons(df).collect()}
    assert (rows[0].kind, rows[0].person_id, rows[0].first_name, rows[0].email) == ("upsert", 1, "John", "john.doe@email.com")
    assert (rows[1].kind, rows[1].person_id, rows[1].first_name, rows[1].last_name) == ("upsert", 2, " JANE ", None)
    assert (rows[2].kind, rows[2].key, rows[2].person_id) == ("tombstone", "3", None)
    assert (rows[3].kind, rows[3].reason) == ("bad", "bad_field")


def test_decode_messages(spark):
    df = log(spark, [
        record("object", 0, None, {"message": "Hello World, ceci est un message de type MessageInfo", "author": "John Doe"}),
        record("object", 1, None, '{"author":"a","message":"\\u00eatre \\ud83d\\ude00"}'),
        record("object", 2, None, {"Message": "x", "Author": "y"}),
        record("object", 3, None, {"message": 42, "author": "a"}),
        record("object", 4, None, None),
        record("object", 5, None, ""),
        record("object", 6, None, '["a"]'),
    ])
    rows = {r.offset: r for r in decode_messages(df).collect()}
    assert rows[0].valid and rows[0].author == "John Doe"
    assert rows[1].valid and rows[1].message == "être 😀"
    assert rows[2].valid and rows[2].message is None and rows[2].author is None
    assert (rows[3].valid, rows[3].reason) == (False, "bad_field")
    assert (rows[4].valid, rows[4].reason) == (False, "null_value")
    assert (rows[5].valid, rows[5].reason) == (False, "empty")
    assert (rows[6].valid, rows[6].reason) == (False, "not_object")


@pytest.mark.parametrize("key,expected", [
    ("42", 42), ("-3", -3), ("0" * 30 + "42", 42), ("-2147483648", -2147483648), ("2147483648", None),
    ("99999999999", None), ("000", 0), ("4x", None), ("-", None), ("", None), ("7\n", None), (None, None)])
def test_record_key_as_id(spark, key, expected):
    row = spark.createDataFrame([(key,)], "key string").select(key_as_id(F.col("key")).alias("id")).first()
    assert row.id == expected
