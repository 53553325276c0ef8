"""Plain-Python models of the jobs, used as brute-force references in tests.

They read whole tables into memory, so they only suit small test data.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

NON_WORD = re.compile(r"[^A-Za-z0-9_]+")
UNICODE_WORD = re.compile(r"(?:[^\W]|_)+")


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def one_per_position(records: list[dict]) -> list[dict]:
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def text(b: bytes | None) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", "replace")


def default_tokens(t: str | None) -> list[str]:
    if t is None:
        return []
    if t == "":
        return [""]
    parts = NON_WORD.split(t.lower())
    if not any(parts):
        return []
    return [parts[0]] + [p for p in parts[1:] if p]


def space_tokens(t: str | None) -> list[str]:
    if t is None:
        return []
    if t == "":
        return [""]
    parts = t.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def unicode_tokens(t: str | None) -> list[str]:
    if t is None:
        return []
    out, cur = [], []
    import unicodedata
    for ch in t:
        cat = unicodedata.category(ch)
        if cat[0] in "LMN" or ch == "_":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def word_count(records: list[dict], tokenizer=default_tokens) -> dict[str, int]:
    c = Counter()
    for r in one_per_position(records):
        c.update(tokenizer(text(r["value"])))
    return dict(c)


def _int(v, required: bool):
    """(value, ok) for an integer field: JSON integer or digit string in 32-bit range."""
    if v is None:
        return None, not required
    if isinstance(v, bool):
        return None, False
    if isinstance(v, int):
        return v, -(2 ** 31) <= v < 2 ** 31
    if isinstance(v, str) and v.isascii() and v.isdigit():
        n = int(v)
        return n, n < 2 ** 31
    return None, False


def decode(value, strings: list[str], ints: list[str], required: str | None):
    """('tombstone'|'upsert'|'bad', fields or reason)."""
    if value is None:
        return "tombstone", None
    b = bytes(value)
    if not b:
        return "bad", "empty"
    try:
        o = json.loads(b.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad", "malformed"
    if not isinstance(o, dict):
        return "bad", "not_object"
    out = {}
    for f in strings:
        v = o.get(f)
        if v is not None and not isinstance(v, str):
            return "bad", "bad_field"
        out[f] = v
    for f in ints:
        n, ok = _int(o.get(f), f == required)
        if not ok:
            return "bad", "bad_field"
        out[f] = n
    return "upsert", out


def decode_person(value):
    return decode(value, ["firstName", "lastName", "email"], ["id"], "id")


def decode_order(value):
    return decode(value, ["name", "description"], ["id", "personId"], "id")


def key_id(key) -> int | None:
    if key is None:
        return None
    k = bytes(key).decode("utf-8", "replace")
    if re.fullmatch(r"[0-9]{1,18}", k) and int(k) < 2 ** 31:
        return int(k)
    return None


def latest_by_id(records: list[dict], decoder) -> dict[int, dict]:
    """id -> fields of live ids under the bill rules."""
    best = {}
    for r in records:
        kind, f = decoder(r["value"])
        if kind == "bad":
            continue
        i = f["id"] if kind == "upsert" else key_id(r["key"])
        if i is None:
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        if i not in best or order > best[i][0]:
            best[i] = (order, kind, f)
    return {i: f for i, (_, kind, f) in best.items() if kind == "upsert"}


def latest_by_key(records: list[dict], decoder) -> dict[str, tuple]:
    """key -> (fields, partition, offset) of live record keys."""
    best = {}
    for r in records:
        if r["key"] is None:
            continue
        kind, f = decoder(r["value"])
        if kind == "bad":
            continue
        k = bytes(r["key"]).decode("utf-8", "replace")
        order = (r["offset"], r["partition"])
        if k not in best or order > best[k][0]:
            best[k] = (order, kind, f, r["partition"], r["offset"])
    return {k: (f, p, o) for k, (_, kind, f, p, o) in best.items() if kind == "upsert"}


def bills(person_records: list[dict], order_records: list[dict]) -> dict[int, tuple]:
    persons = latest_by_id(person_records, decode_person)
    orders = latest_by_id(order_records, decode_order)
    owned = defaultdict(list)
    for oid, f in orders.items():
        if f["personId"] is not None:
            owned[f["personId"]].append((oid, f["name"], f["description"], f["personId"]))
    return {pid: (f["firstName"], f["lastName"], f["email"], sorted(owned.get(pid, [])))
            for pid, f in persons.items()}


def positions(commits: list[dict], group: str) -> dict[tuple, int]:
    best = {}
    for c in commits:
        if c["group_id"] != group:
            continue
        k = (c["topic"], c["partition"])
        o = (c["committed_at"], c["committed_offset"])
        if k not in best or o > best[k]:
            best[k] = o
    return {k: v[1] for k, v in best.items()}
