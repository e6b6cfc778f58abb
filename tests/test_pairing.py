"""The set-based pairing walk against a direct sequential reading of the rule."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfwise.operators import pairing as P

SPEC_FIELDS = "uuid long, side string, kafka_partition int, kafka_offset long, broker_ts timestamp"


def sequential(records):
    """Walk each key's records in order with one slot per side."""
    by_key = {}
    for r in sorted(records, key=lambda r: (r[0], r[4], r[1], r[2], r[3])):
        by_key.setdefault(r[0], []).append(r)
    pairs, pending, lost = [], [], {}
    for key, rows in by_key.items():
        slot = {"D": None, "H": None}
        for r in rows:
            side, other = r[1], "H" if r[1] == "D" else "D"
            if slot[side] is not None:
                lost[(key, side)] = lost.get((key, side), 0) + 1
            slot[side] = r
            if slot[other] is not None:
                d, h = slot["D"], slot["H"]
                pairs.append((key, d[3], h[3]))
                slot = {"D": None, "H": None}
        pending += [(key, s, slot[s][3]) for s in "DH" if slot[s] is not None]
    return sorted(pairs), sorted(pending), lost


def walk_result(spark, records, chunk_seconds):
    log = spark.createDataFrame(records, SPEC_FIELDS)
    spec = P.LogSpec(carry=("kafka_offset",), chunk_seconds=chunk_seconds)
    walked = P.walk(log, spec).cache()
    got_pairs = sorted(
        (r.uuid, r.kafka_offset if r.side == "D" else r.prev_kafka_offset,
         r.kafka_offset if r.side == "H" else r.prev_kafka_offset)
        for r in walked.where("paired").collect())
    got_pending = sorted((r.uuid, r.side, r.kafka_offset)
                         for r in walked.where("pending").collect())
    got_lost = {}
    for r in walked.where("overwritten").collect():
        got_lost[(r.uuid, r.side)] = got_lost.get((r.uuid, r.side), 0) + 1
    walked.unpersist()
    return got_pairs, got_pending, got_lost


def records_from(sides, key=1, start=dt.datetime(2026, 3, 1), step_minutes=7):
    return [(key, s, 0, i, start + dt.timedelta(minutes=step_minutes * i))
            for i, s in enumerate(sides)]


# Arrival order -> pairs (as offsets of D and H records) and the waiting record.
CASES = [
    ("D", [], [("D", 0)]),
    ("DH", [(0, 1)], []),
    ("HD", [(1, 0)], []),
    ("DDH", [(1, 2)], []),
    ("DHH", [(0, 1)], [("H", 2)]),
    ("DHDH", [(0, 1), (2, 3)], []),
    ("DHHD", [(0, 1), (3, 2)], []),
    ("DDHH", [(1, 2)], [("H", 3)]),
    ("HHDDH", [(2, 1), (3, 4)], []),
]


@pytest.mark.parametrize("sides,pairs,pending", CASES)
@pytest.mark.parametrize("chunk_seconds", [60, 3600 * 24 * 365])
def test_worked_cases(spark, sides, pairs, pending, chunk_seconds):
    got_pairs, got_pending, _ = walk_result(spark, records_from(sides), chunk_seconds)
    assert got_pairs == sorted((1, d, h) for d, h in pairs)
    assert got_pending == sorted((1, s, o) for s, o in pending)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_logs_match_sequential_walk(spark, seed):
    rng = random.Random(seed)
    records, offset = [], 0
    base = dt.datetime(2026, 3, 1)
    for key in range(12):
        # One hot key with many records, the rest short; minutes apart so
        # small chunks cut every key's history into many pieces.
        n = 300 if key == 0 else rng.randint(1, 12)
        t = base
        for _ in range(n):
            t += dt.timedelta(minutes=rng.choice([0, 1, 3, 90]))
            records.append((key, rng.choice("DH"), rng.randint(0, 2), offset, t))
            offset += 1
    want = sequential(records)
    for chunk in (60, 3600, 10 ** 9):
        assert walk_result(spark, records, chunk) == want
