from envelope import log, record
from topiclake.operators.decode import decode_orders, decode_persons
from topiclake.operators.tables import latest_by_key, live_persons


def person(offset, key, pid, name):
    value = None if pid is None else {"id": pid, "firstName": name, "lastName": None, "email": None}
    return record("person", offset, key, value)


def order(offset, key, oid, owner):
    value = None if oid is None else {"id": str(oid), "name": f"o{oid}", "description": None, "personId": owner}
    return record("command", offset, key, value)


# Both logs are made up for the test.
SHARED_KEY_LOG = [
    person(1, "a", 1, "John"), order(2, "a", 10, 1), order(3, "a", 11, 1), person(4, "b", 1, "Johnny"),
    order(5, "b", 12, 1), person(6, "c", 2, "Jane"), person(7, "d", 3, "Max"), order(8, "d", 13, 1),
    person(9, "e", 4, "Zoe"), order(10, "e", 14, 4), person(11, "e", None, None), person(12, None, 5, "Sam"),
]

OWN_ID_LOG = [
    person(1, "1", 1, "John"), order(2, "10", 10, 1), order(3, "11", 11, 1), order(4, "12", 12, 2),
    person(5, "2", 2, "Jane"), order(6, "10", 10, 2), order(7, "11", None, None), person(8, "1", 1, "Johnny"),
    person(9, "3", 3, "Max"), person(10, "3", None, None),
]


def _tables(spark, rows, with_time=False):
    df = log(spark, rows)
    p = latest_by_key(decode_persons(df.where("topic = 'person'")),
                      ["person_id", "first_name", "last_name", "email"] + (["timestamp"] if with_time else []))
    o = latest_by_key(decode_orders(df.where("topic = 'command'")), ["order_id", "name", "description", "person_id"])
    return p, o


def _join(spark, how):
    p, o = _tables(spark, SHARED_KEY_LOG)
    out = p.select("key", "person_id").join(o.select("key", "order_id"), "key", how)
    return sorted(tuple(r) for r in out.select("key", "person_id", "order_id").collect())


def test_left_join(spark):
    assert _join(spark, "left") == [("a", 1, 11), ("b", 1, 12), ("c", 2, None), ("d", 3, 13)]


def test_inner_join(spark):
    assert _join(spark, "inner") == [("a", 1, 11), ("b", 1, 12), ("d", 3, 13)]


def test_right_join(spark):
    assert _join(spark, "right") == [("a", 1, 11), ("b", 1, 12), ("d", 3, 13), ("e", None, 14)]


def test_bad_record_is_not_a_delete(spark):
    df = log(spark, [person(1, "1", 1, "John"), record("person", 2, "1", ""), record("person", 3, "1", "{bad")])
    assert [r.person_id for r in live_persons(decode_persons(df)).collect()] == [1]
