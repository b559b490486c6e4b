"""Curation and profiles against brute-force answers computed in pandas or
numpy, on small made-up rows and on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.operators import curation as cu
from quayside.operators import expectations as ex
from quayside.operators import profile as pf
from quayside.schemas import STAFF_PAYLOAD
from quayside.session import read_table

STAFF = "file_id bigint, " + ", ".join(f"{c} string" for c in STAFF_PAYLOAD)
LANDED = "file_id bigint, share_name string, directory_name string, file_name string, size_bytes bigint, landed_time timestamp_ntz"


def staff_row(fid, eid, hire="17-06-03", notes=None, salary="1.00"):
    return (fid, eid, "A B", None, "HR", hire, salary, None, notes)


def test_curation_keeps_one_copy_per_delivery(spark):
    t = dt.datetime(2026, 1, 5, 12, 0)
    landed = spark.createDataFrame(
        [(1, "s", "in", "a_20260105T120000.csv", 1, t), (2, "s", "in", "a_20260105T130000.parquet", 1, t),
         (2, "s", "in", "a_20260105T130000.parquet", 1, t)],
        LANDED,
    )
    rows = [
        staff_row(1, "E1"), staff_row(1, "E1"),            # exact repeat inside a delivery
        staff_row(1, "E2", notes=None), staff_row(1, "E2", notes=None),
        staff_row(1, "E3", notes="x "), staff_row(1, "E3", notes="x"),  # differ only by a trailing space
        staff_row(1, "E4", hire="31-02-03"), staff_row(1, "E4", hire="n/a"),  # both dates unreadable
        staff_row(2, "E1"),                                 # same row in another delivery
    ]
    staff = spark.createDataFrame(rows, STAFF)
    cur = cu.curated_rows(landed, staff).collect()
    by = sorted((r.file_id, r.employee_id, r.notes or "", r.hire_date or "") for r in cur)
    assert by == [
        (1, "E1", "", "06-17-2003"), (1, "E2", "", "06-17-2003"), (1, "E3", "x", "06-17-2003"),
        (1, "E3", "x ", "06-17-2003"), (1, "E4", "", ""), (1, "E4", "", ""), (2, "E1", "", "06-17-2003"),
    ]
    assert {(r.year, r.month, r.day, r.hour) for r in cur if r.file_id == 2} == {("2026", "01", "05", "13")}
    again = cu.dedup_delivery_rows(cu.dedup_delivery_rows(staff))
    assert again.count() == cu.dedup_delivery_rows(staff).count() == 7
    rejects = {r.file_id: (r.source_count, r.target_count, r.reject_count) for r in cu.reject_counts(landed, staff).collect()}
    assert rejects == {1: (8, 6, 2), 2: (1, 1, 0)}


def test_latest_declaration_wins(spark):
    deliveries = spark.createDataFrame([(1, "a_1.csv", "a.csv"), (2, "a_2.csv", "a.csv")], "file_id bigint, file_name string, object_name string")
    declared = spark.createDataFrame(
        [("a.csv", 5, None, 10, dt.datetime(2026, 1, 1), "a_1.csv"),
         ("a.csv", 6, None, 10, dt.datetime(2026, 1, 2), "a_1.csv"),
         ("a.csv", 7, None, 10, None, "a_1.csv"),
         ("a.csv", 9, None, 10, dt.datetime(2026, 1, 3), None)],
        "object_name string, declared_count bigint, declared_balance decimal(38,6), declared_size bigint, arrival_time timestamp_ntz, delivery string",
    )
    out = {r.file_id: r for r in ex.declaration_candidates(deliveries, declared).collect()}
    assert out[1].declarations == 3 and out[1].declared_count == 6
    assert out[2].declarations == 1 and out[2].declared_count == 9


def test_exact_quantiles_match_numpy(spark, sf001):
    for table, column in [("crm_customers", "balance"), ("landed_files", "size_bytes"), ("declared_deliveries", "declared_count")]:
        df = read_table(spark, sf001, table)
        values = np.array([float(r[0]) for r in df.select(column).collect() if r[0] is not None])
        got = pf.exact_quantiles(df, column, [0.25, 0.5, 0.75], buckets=16)
        for p in [0.25, 0.5, 0.75]:
            assert got[p] == pytest.approx(float(np.quantile(values, p)), rel=1e-9, abs=1e-9), (table, p)


def test_top_values_match_pandas(spark, sf001):
    staff = read_table(spark, sf001, "staff_rows")
    got = pf.profile_top_values(staff, ["employee_id", "dept_code", "salary"], k=5, salt_buckets=4).collect()
    pdf = staff.select("employee_id", "dept_code", "salary").toPandas()
    for col in ["employee_id", "dept_code", "salary"]:
        counts = pdf[col].dropna().value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:5]
        mine = sorted((r.rank, r.value, r["count"]) for r in got if r.column_name == col)
        assert [(v, c) for _, v, c in mine] == [(v, int(c)) for v, c in ranked], col


def test_histogram_matches_numpy(spark, sf001):
    crm = read_table(spark, sf001, "crm_customers")
    got = sorted((r.bin, r["count"]) for r in pf.profile_histogram(crm, "balance", 20).collect())
    vals = [r[0] for r in crm.select("balance").collect() if r[0] is not None]
    lo, hi = min(vals), max(vals)
    expect = [0] * 20
    for v in vals:
        b = 1 if hi == lo else min(int((v - lo) * 20 // (hi - lo)) + 1, 20)
        expect[b - 1] += 1
    assert [c for _, c in got] == expect and [b for b, _ in got] == list(range(1, 21))


def test_approx_distinct_within_bounds(spark, sf001):
    staff = read_table(spark, sf001, "staff_rows")
    cols = ["file_id", "employee_id", "dept_code", "notes"]
    got = {r.column_name: r for r in pf.profile_columns_approx(staff, cols).collect()}
    for c in cols:
        exact = staff.where(F.col(c).isNotNull()).select(c).distinct().count()
        est = got[c].approx_distinct
        if exact < 100:
            assert est == exact, c
        else:
            assert abs(est - exact) <= 0.05 * exact, c
