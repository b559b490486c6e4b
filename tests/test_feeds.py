"""Proposed contracts and matched declarations against plain versions, on made-up deliveries."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal

from quayside.operators import feeds

DAY = 86400
SEEN = "object_name string, records bigint, arrival_time timestamp_ntz, declared_size bigint"
FILES = "file_id bigint, object_name string, landed_time timestamp_ntz, records bigint"
TOLD = "object_name string, arrival_time timestamp_ntz, declared_count bigint, declared_balance decimal(38,6), declared_size bigint, extra string"


def plain_contract(rows, tenths):
    needed = -(-tenths * len(rows) // 10)
    counts = sorted(r[1] for r in rows)
    _, low, high = min((b - a, a, b) for a in counts for b in counts if sum(a <= c <= b for c in counts) >= needed)
    sizes = Counter(r[3] for r in rows if r[3] is not None)
    size = min(sizes, key=lambda s: (-sizes[s], s)) if sizes else None
    times = [r[2].hour * 3600 + r[2].minute * 60 + r[2].second for r in rows if r[2]]
    if not times:
        return len(rows), low, high, size, None, None
    needed = -(-tenths * len(times) // 10)

    def in_time(expected, minutes):
        return sum((expected - t) % DAY <= 60 * minutes for t in times)

    # The least gap that reaches enough arrivals, in whole minutes.
    gaps = [sorted((e - t) % DAY for t in times)[needed - 1] for e in times]
    minutes = math.ceil(min(gaps) / 60)
    best = min(times, key=lambda e: (-in_time(e, minutes), e))
    return len(rows), low, high, size, dt.datetime(1900, 1, 1) + dt.timedelta(seconds=best), minutes


def test_proposed_contracts_equal_a_search_over_all_ranges(spark):
    draw = random.Random(5)
    rows = []
    for feed in range(30):
        around = draw.choice([0, 60, 40000, DAY - 30])
        for _ in range(draw.choice([1, 2, 9, 10, 11, 30])):
            second = (around + draw.randint(-4000, 4000)) % DAY if draw.random() < 0.8 else draw.randrange(DAY)
            at = dt.datetime(2026, 3, draw.randint(1, 28)) + dt.timedelta(seconds=second, microseconds=draw.randrange(10**6))
            late = None if feed % 7 == 0 or draw.random() < 0.1 else at
            rows.append((f"feed{feed}", draw.randint(0, 25), late, draw.choice([None, 1000, 2000, 3000])))
    table = spark.createDataFrame(rows, SEEN)
    for tenths in (5, 9, 10):
        found = {r[0]: tuple(r)[1:] for r in feeds.propose_contracts(table, tenths / 10).collect()}
        assert found == {name: plain_contract([r for r in rows if r[0] == name], tenths) for name in {r[0] for r in rows}}
    assert feeds.propose_contracts(table.limit(0)).isEmpty()


def plain_matches(files, told, minutes):
    def last(value):
        return (value is None, -(value or 0))

    told = list({t[:5] for t in told if t[1]})
    pairs = [
        (abs(f[2] - t[1]), f[0], t[1], last(t[2]), last(t[3]), last(t[4]), t)
        for f in files
        for t in told
        if f[2] and f[1] == t[0] and abs(f[2] - t[1]) <= dt.timedelta(minutes=minutes)
    ]
    found, used = {}, set()
    for away, file_id, *_, t in sorted(pairs, key=lambda p: p[:6]):
        if file_id not in found and t not in used:
            found[file_id] = (t[1], int(away.total_seconds()), t[2], t[3])
            used.add(t)
    none = (None,) * 4
    return {(f[0], f[1], *found.get(f[0], none), f[3], None if found.get(f[0], none)[2] is None else found[f[0]][2] == f[3]) for f in files}


def test_matches_are_taken_closest_first(spark):
    draw = random.Random(8)

    def time():
        # Whole minutes make ties; some fall before 1970.
        start = draw.choice([dt.datetime(1969, 12, 31, 20), dt.datetime(2026, 3, 29)])
        return start + dt.timedelta(minutes=draw.randrange(400), microseconds=draw.choice([0, 0, 0, 999_999]))

    feeds_named = ["a.csv", "b.csv", "B.csv"]
    files = [(i, draw.choice(feeds_named), time() if i % 17 else None, draw.randint(1, 3)) for i in range(90)]
    told = [
        (draw.choice(feeds_named), time() if i % 13 else None, draw.choice([None, 1, 2, 3]), draw.choice([None, Decimal(5), Decimal(-5)]), draw.choice([None, 7]), str(i))
        for i in range(120)
    ]
    told += told[:20]
    files_table, told_table = spark.createDataFrame(files, FILES), spark.createDataFrame(told, TOLD)
    for minutes in (60, 7):
        found = feeds.match_declarations(files_table, told_table, minutes)
        assert {tuple(r) for r in found.collect()} == plain_matches(files, told, minutes)
    alone = feeds.match_declarations(files_table, told_table.limit(0)).collect()
    assert len(alone) == len(files) and all(r["arrival_time"] is None for r in alone)
