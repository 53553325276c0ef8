"""Replay positions and erasure of deleted customers, against plain Python over whole logs."""

import datetime as dt
import os
import random

import brute
import pytest
from envelope import log, record

from topiclake.operators.logs import replay_positions
from topiclake.plans import bills


def replays(records):
    by_part = {}
    for r in brute.one_per_position(records):
        by_part.setdefault((r["topic"], r["partition"]), []).append((r["offset"], r["timestamp"].date()))
    rows = set()
    for part, own in by_part.items():
        for day in {d for _, d in own}:
            start = min(o for o, d in own if d >= day)
            read = [d for o, d in own if o >= start]
            rows.add((*part, day, start, len(read), sum(d < day for d in read)))
    return rows


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_replay_positions_across_blocks(spark, block):
    draw = random.Random(block)
    rows = [record("text", o * 3, None, "x", draw.randrange(2), o * 20_000 - draw.randrange(300_000) * (o % 5 == 0))
            for o in range(60)]
    records = log(spark, rows + rows[:9])
    model = replays([r.asDict() for r in records.collect()])
    assert {tuple(r) for r in replay_positions(records, block).collect()} == model
    assert replay_positions(records.limit(0)).count() == 0


def erased(records):
    """(partition, offset) of the records that stay."""
    best, owners = {}, {}
    for r in brute.one_per_position(records):
        kind, f = brute.decode_person(r["value"])
        owner = f["id"] if kind == "upsert" else brute.key_id(r["key"])
        owners[(r["partition"], r["offset"])] = kind, owner
        if kind != "bad" and owner is not None:
            best[owner] = max(best.get(owner, (dt.datetime.min,)), (r["timestamp"].replace(tzinfo=None), r["partition"], r["offset"], kind))
    return {at for at, (kind, owner) in owners.items() if kind == "tombstone"
            or not (owner is None or owner in best and best[owner][3] == "tombstone")}
