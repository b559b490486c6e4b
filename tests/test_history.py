"""Versions of staff records and missed delivery days, on small made-up deliveries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quayside.operators import history as hs
from quayside.schemas import STAFF_PAYLOAD

STAFF = ", ".join(["file_id bigint", *[f"{c} string" for c in STAFF_PAYLOAD]])


def test_versions_last_while_the_state_stays(spark):
    names = ["a_20260101T000000.csv", "a_20260102T000000.csv", "a_20260103T000000.csv", "a_20260104T000000.csv", "a_20260105T000000.csv", "j_20260101T000000.json"]
    landed = spark.createDataFrame(list(enumerate(names)), "file_id bigint, file_name string")

    def row(file_id, name, salary="1", employee="E", notes=None):
        return (file_id, employee, name, None, "HR", "17-06-03", salary, None, notes)

    staff = [row(0, "A"), row(0, "A", notes="no part of the state"), row(1, "A"), row(1, "B"), row(2, "B"), row(2, "A"), row(2, "A"), row(4, "A")]
    staff += [row(0, "A", employee="N"), row(3, "A", "n/a", employee="N"), row(3, "X", employee=None)]
    lines = [(5, 1, '{"employee_id":"E","name":"J","salary":2.5,"hire_date":"01-01-04"}'), (5, 2, "{")]
    states = hs.staff_states(landed, spark.createDataFrame(staff, STAFF), spark.createDataFrame(lines, "file_id bigint, line_no int, line string"))
    found = hs.staff_versions(states, landed)
    day = {n: dt.datetime(2026, 1, n) for n in range(1, 6)}
    one = Decimal(1)
    assert {tuple(r) for r in found.collect()} == {
        ("a.csv", "E", 1, "A", "HR", "06-17-2003", one, day[1], day[2], 1),
        ("a.csv", "E", 2, "A", "HR", "06-17-2003", one, day[2], day[5], 2),
        ("a.csv", "E", 2, "B", "HR", "06-17-2003", one, day[2], day[5], 2),
        ("a.csv", "E", 3, "A", "HR", "06-17-2003", one, day[5], None, 1),
        ("a.csv", "N", 1, "A", "HR", "06-17-2003", one, day[1], day[4], 1),
        ("a.csv", "N", 2, "A", "HR", "06-17-2003", None, day[4], None, 1),
        ("j.json", "E", 1, "J", None, "01-01-2004", Decimal("2.5"), day[1], None, 1),
    }


def test_missed_days_are_the_gaps_between_deliveries(spark):
    names = ["a_20260103T000000.csv", "a_20260103T110000.csv", "a_20260106T000000.csv", "b_20260101T000000.xlsx", "b_20260108T000000.csv"]
    landed = spark.createDataFrame(list(enumerate(names)), "file_id bigint, file_name string")
    contracts = spark.createDataFrame([("a.csv",), ("a.csv",), ("c.csv",)], "object_name string")
    declared = spark.createDataFrame([("x", "a_20260105T000000.csv"), ("x", "a_20260105T010000.csv"), ("x", None), ("a.csv", "a_20260109T000000.csv")], "object_name string, delivery string")
    found = hs.missed_days(landed, contracts, declared)
    day = {n: dt.date(2026, 1, n) for n in range(1, 9)}
    assert {tuple(r) for r in found.collect()} == {
        ("a.csv", day[1], day[2], 2, 0),
        ("a.csv", day[4], day[5], 2, 1),
        ("a.csv", day[7], day[8], 2, 0),
        ("c.csv", day[1], day[8], 8, 0),
    }
    assert hs.missed_days(landed.limit(0), contracts, declared).isEmpty()
