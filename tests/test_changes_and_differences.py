"""Changes between deliveries, differences between lake and source, and reject reasons, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quayside.operators import curation as cu
from quayside.schemas import STAFF_PAYLOAD

T0 = dt.datetime(2026, 1, 5, 12)


def test_staff_changes_ignore_order_and_repeats(spark):
    landed = [(9, "a_20260101T000000.csv"), (3, "a_20260102T000000.csv"), (3, "a_20260102T000000.csv"), (4, "a_20260102T000000.csv"), (5, "a_20260103T000000.csv"), (6, "b_20260103T000000.csv")]
    staff = {
        9: [("1", "x", None), ("1", "y", None), ("2", "x", None), ("", "x", None), (None, "x", None)],
        3: [("1", "y", None), ("1", "x", None), ("1", "x", None), ("2", None, "x"), ("3", "x", None)],
        5: [("3", "x", None)],
        6: [("3", "x", None)],
    }
    rows = [(f, e, n, m, *[None] * 5) for f, own in staff.items() for e, n, m in own]
    found = cu.staff_changes(
        spark.createDataFrame(landed, "file_id bigint, file_name string"),
        spark.createDataFrame(rows, ", ".join(["file_id bigint", *[f"{c} string" for c in STAFF_PAYLOAD]])),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("a.csv", 9, None, 3, 0, 0, 0),
        ("a.csv", 3, 9, 1, 1, 1, 1),
        ("a.csv", 4, 3, 0, 3, 0, 0),
        ("a.csv", 5, 4, 1, 0, 0, 0),
        ("b.csv", 6, None, 1, 0, 0, 0),
    }
