"""Curation of json and xml records, and figures that must not be rounded, on small made-up deliveries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quayside.operators import deliveries as dl
from quayside.operators import expectations as ex
from quayside.operators import rules as rl

T0 = dt.datetime(2026, 1, 5, 12)
LANDED = "file_id bigint, file_name string, landed_time timestamp_ntz"
LINES = "file_id bigint, line_no int, line string"
STAFF = "file_id bigint, " + ", ".join(f"{c} string" for c in dl.STAFF_PAYLOAD)


def test_balance_rules_compare_totals_before_any_rounding(spark):
    landed = spark.createDataFrame([(1, "a_20260105T120000.csv", T0)], LANDED)
    staff = spark.createDataFrame([(1, "E1", *[None] * 4, "99.999", None, None)], STAFF)
    declared = spark.createDataFrame(
        [("a.csv", 1, Decimal("99.999"), 10, T0, "a_20260105T120000.csv")],
        "object_name string, declared_count bigint, declared_balance decimal(38,6), declared_size bigint, arrival_time timestamp_ntz, delivery string",
    )
    contracts = spark.createDataFrame(
        [("a.csv", "salary", 1, 5, 10, dt.datetime(1900, 1, 1, 12, 0), 60)],
        "object_name string, balance_column string, min_rows bigint, max_rows bigint, expected_size bigint, expected_time timestamp_ntz, buffer_minutes int",
    )
    manifest = ex.delivery_manifest(landed, staff, spark.createDataFrame([], LINES), declared, contracts)
    for scale, value in ((0, "99"), (2, "99.99")):
        for row in rl.rule_results(manifest, declared, scale, rule_ids=[2, 9]).collect():
            assert (row["status"], row["source_value"], row["target_value"]) == ("Passed", value, value)
