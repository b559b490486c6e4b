"""Rule truth tables on hand-made manifest rows: both outcomes, boundaries,
midnight windows and missing control rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quayside.operators import jobs as jb
from quayside.operators import rules as rl

MANIFEST = (
    "object_name string, file_id bigint, file_name string, stamp timestamp_ntz, records bigint, "
    "distinct_records bigint, exact_total decimal(38,2), written_total decimal(38,2), declared_count bigint, "
    "declared_balance decimal(38,6), declared_size bigint, arrival_time timestamp_ntz, min_rows bigint, "
    "max_rows bigint, expected_size bigint, expected_time timestamp_ntz, buffer_minutes int, "
    "declared_match boolean, contract_match boolean"
)


def t(h, m, s=0):
    return dt.datetime(2026, 1, 5, h, m, s)


def e(h, m):
    return dt.datetime(1900, 1, 1, h, m)


def row(file_id, **kw):
    base = dict(
        object_name="o.csv", file_id=file_id, file_name=f"o_{file_id}.csv", stamp=t(12, 0), records=10,
        distinct_records=9, exact_total=Decimal("100.01"), written_total=Decimal("90.00"), declared_count=10,
        declared_balance=Decimal("100.99"), declared_size=1000, arrival_time=t(12, 0), min_rows=1, max_rows=10,
        expected_size=1000, expected_time=e(12, 0), buffer_minutes=30, declared_match=True, contract_match=True,
    )
    base.update(kw)
    return tuple(base[k.split()[0]] for k in MANIFEST.split(", "))


def results(spark, rows, scale=0):
    manifest = spark.createDataFrame(rows, MANIFEST)
    declared = spark.createDataFrame([("o.csv",)], "object_name string")
    out = rl.rule_results(manifest, declared, scale=scale).collect()
    return {(r["file_id"], r["rule_id"]): r for r in out}


def test_count_balance_threshold(spark):
    r = results(spark, [row(1), row(2, declared_count=11, records=11, max_rows=10), row(3, records=0, declared_count=0)])
    assert r[(1, 1)].status == "Passed" and r[(1, 2)].status == "Passed" and r[(1, 3)].status == "Passed"
    assert r[(1, 2)].source_value == "100" and r[(1, 2)].target_value == "100"
    assert r[(2, 3)].status == "Failed" and r[(2, 3)].source_value == "MinValue = 1 and MaxValue = 10"
    assert r[(3, 3)].status == "Failed" and r[(3, 1)].status == "Passed"


def test_balance_scale(spark):
    r = results(spark, [row(1)], scale=2)
    assert r[(1, 2)].status == "Failed"
    assert (r[(1, 2)].source_value, r[(1, 2)].target_value) == ("100.99", "100.01")


def test_arrival_windows_cross_midnight(spark):
    rows = [
        row(1, buffer_minutes=0, arrival_time=t(12, 0), expected_time=e(12, 0)),
        row(2, expected_time=e(0, 10), arrival_time=t(23, 55)),
        row(3, expected_time=e(23, 50), arrival_time=t(0, 5)),
        row(4, expected_time=e(12, 0), arrival_time=t(11, 30)),
        row(5, expected_time=e(12, 0), arrival_time=t(12, 30)),
    ]
    r = results(spark, rows)
    assert (r[(1, 6)].status, r[(1, 7)].status) == ("On Time", "Failed")
    assert (r[(2, 6)].status, r[(2, 7)].status) == ("On Time", "Passed")
    assert (r[(3, 6)].status, r[(3, 7)].status) == ("Delay", "Passed")
    assert (r[(4, 6)].status, r[(4, 7)].status) == ("On Time", "Failed")
    assert (r[(5, 6)].status, r[(5, 7)].status) == ("Delay", "Failed")
    assert r[(2, 6)].target_value == "23:40:00 between 00:10:00"
    assert r[(2, 7)].target_value == "23:55:00 present in between 23:40:00, 00:40:00"


def test_missing_rows_fail_with_reason(spark):
    rows = [
        row(None, file_name=None, records=None, distinct_records=None, exact_total=None, written_total=None),
        row(2, declared_match=False, declared_count=None, declared_balance=None, declared_size=None, arrival_time=None),
        row(3, contract_match=False, min_rows=None, max_rows=None, expected_size=None, expected_time=None, buffer_minutes=None),
        row(4, records=None),
    ]
    r = results(spark, rows)
    assert all(r[(None, i)].status == "Failed" for i in [1, 2, 3, 5, 6, 7, 8, 9])
    assert r[(None, 1)].reason == "NoDelivery"
    assert r[(None, 4)].status == "Passed"
    assert r[(2, 1)].reason == "NoDeclaration" and r[(2, 3)].status == "Passed"
    assert r[(3, 3)].reason == "NoContract" and r[(3, 1)].status == "Passed"
    assert r[(4, 1)].reason == "NullValue"


def test_assignments_repeat_and_unknown_ids(spark):
    jobs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "job_id bigint, job_name string")
    rules = spark.createDataFrame([(1, 1), (1, 1), (1, 42), (2, 3)], "job_id bigint, rule_id int")
    assigned = jb.resolved_job_rules(jobs, rules, "a").collect()
    assert [(r.rule_id, r.times) for r in assigned] == [(1, 2)]
    assert jb.resolved_job_rules(jobs, rules, "b").count() == 0
    manifest = spark.createDataFrame([row(1)], MANIFEST)
    declared = spark.createDataFrame([("o.csv",)], "object_name string")
    log = rl.job_rule_log(rl.rule_results(manifest, declared), jobs, rules, "a").collect()
    assert sorted(r.rule_id for r in log) == [1, 1]
    summary = rl.rule_summary(rl.job_rule_log(rl.rule_results(manifest, declared), jobs, rules, "a")).first()
    assert summary.summary == "CountValidation passed | CountValidation passed" and summary.rules == 2


def test_failure_reasons_match_per_job_rule_logs(spark, sf001):
    from quayside.plans import reconciliation as rc

    got = {(r.job_id, r.rule_id, r.cause): r.failures for r in rc.rule_failure_reasons(spark, sf001).collect()}
    jobs = rc.Estate(spark, sf001).etl_jobs.collect()
    expected = {}
    for job in {j.job_name for j in jobs}:
        if sum(1 for j in jobs if j.job_name == job) != 1:
            continue
        for r in rc.validate_job_deliveries(spark, sf001, job_name=job).where("status = 'Failed'").collect():
            k = (r.job_id, r.rule_id, r.reason or "Mismatch")
            expected[k] = expected.get(k, 0) + 1
    resolved = {j.job_id for j in jobs if sum(1 for x in jobs if x.job_name == j.job_name) == 1}
    assert {k: v for k, v in got.items() if k[0] in resolved} == expected
