"""Customers under several ids: whole tables against a plain-Python search, and made-up chains."""

import brute
import pytest
from envelope import log, record

from topiclake.operators.grouping import linked_ids
from topiclake.plans import bills

SPACE = " \t\n\x0b\x0c\r\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200b)))


def smallest_reachable(used):
    """{id: smallest id} for {id: set of values}, by visiting all ids that share a value."""
    holders, root = {}, {}
    for i, values in used.items():
        for v in values:
            holders.setdefault(v, []).append(i)
    for first in sorted(used):
        visit = [first] if first not in root else []
        while visit:
            i = visit.pop()
            if i not in root:
                root[i] = first
                visit += [j for v in used[i] for j in holders[v]]
    return root


def merged(persons, orders):
    used = {i: set() for i in brute.latest_by_id(persons, brute.decode_person)}
    for r in persons:
        kind, f = brute.decode_person(r["value"])
        if kind == "upsert" and f["id"] in used and (f["email"] or "").strip(SPACE):
            used[f["id"]].add(f["email"].lower().strip(SPACE))
    root = smallest_reachable(used)
    rows = {c: ([], []) for c in root.values()}
    for i in sorted(root):
        rows[root[i]][0].append(i)
    for order, f in sorted(brute.latest_by_id(orders, brute.decode_order).items()):
        if f["personId"] in root:
            rows[root[f["personId"]]][1].append(order)
    return rows


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whole_tables(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    found = bills.merged_bills(spark, folder).collect()
    expected = merged(*(brute.rows(f"{folder}/{t}_records.parquet") for t in ("person", "order")))
    assert {r.customer_id: (r.person_ids, r.order_ids) for r in found} == expected and len(found) == len(expected)


def test_old_addresses_link_and_deleted_customers_do_not(spark, scratch):
    """Made-up customers: 1 and 2 shared an old address, 4 would link 3 and 5 but was deleted."""
    def person(offset, i, email):
        return record("person", offset, str(i), {"id": i, "email": email})
    log(spark, [person(0, 1, "Ann@x.example"), person(1, 2, " ann@X.example\n"), person(2, 1, "new@x.example"),
                person(3, 3, "c@x.example"), person(4, 4, "c@x.example"), person(5, 4, "e@x.example"),
                person(6, 5, "e@x.example"), record("person", 7, "4", None), person(8, 6, " "), person(9, 7, " "),
                person(10, 8, None), person(10, 8, None)]).write.parquet(f"{scratch}/person_records.parquet")
    log(spark, [record("command", i, str(i), {"id": i, "personId": owner}) for i, owner in enumerate([2, 1, 4, None, 9, 5])]
        ).write.parquet(f"{scratch}/order_records.parquet")
    found = {r.customer_id: (r.person_ids, r.order_ids) for r in bills.merged_bills(spark, scratch).collect()}
    assert found == {1: ([1, 2], [0, 1]), 3: ([3], []), 5: ([5], [5]), 6: ([6], []), 7: ([7], []), 8: ([8], [])}


def test_long_chains_and_a_value_that_many_share(spark, scratch):
    chain = [(i * 7919 % 301, f"v{v}") for i in range(300) for v in (i, i + 1)]
    shared = [(i, "common") for i in range(1000, 3000)] + [(5000, None), (5001, None)]
    used = {}
    for i, value in chain + shared:
        used.setdefault(i, set()).update({value} - {None})
    found = {r.id: r.root for r in linked_ids(spark.createDataFrame(chain + shared, "id int, value string"),
                                              "id", "value", f"{scratch}/links").collect()}
    assert found == {i: root for i, root in smallest_reachable(used).items() if i != root}
