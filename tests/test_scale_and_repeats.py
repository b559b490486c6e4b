"""Plans that hold for very large deliveries, and jobs that are run more than once."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from quayside.operators import curation as cu
from quayside.operators import deliveries as dl
from quayside.operators import profile as pf
from quayside.plans import reconciliation, runs
from quayside.plans.reconciliation import Estate
from quayside.session import new_run_dir
from quayside.sinks.files import write_partitioned
from quayside.sources import files as sf


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_are_compared_under_a_key_of_the_whole_row(spark, sf0001, no_broadcast):
    estate = Estate(spark, sf0001)
    plan = plan_of(cu.curated_rows(estate.landed_files, estate.staff_rows))
    shuffled_by = re.search(r"HashAggregate.*\n.*Exchange hashpartitioning\((\w+)#", plan)
    assert shuffled_by and shuffled_by[1] != "file_id"


def test_large_deliveries_are_counted_and_profiled_by_many_tasks(spark, sf0001, no_broadcast):
    estate = Estate(spark, sf0001)
    written = estate.staff_rows.join(estate.landed_files.select("file_id"), "file_id", "left_semi")
    for measured in (dl.staff_measures(written, with_distinct=False), dl.staff_measures(written), pf.profile_columns(written)):
        shuffled_by = re.findall(r"Exchange hashpartitioning\((\w+)#", plan_of(measured))
        # The join shuffles by file id; the rows are then shuffled anew, by an expression of all keys, to be grouped.
        assert "_groupingexpression" in shuffled_by


def grouped_before_the_shuffle_by(key: str, plan: str) -> list[bool]:
    """For each shuffle by ``key``: whether rows are grouped in the tasks that send them."""
    return ["HashAggregate" in sender for sender in re.findall(rf"Exchange hashpartitioning\({key}#.*\n(.*)", plan)]


def test_tasks_that_read_records_hold_none_of_them(spark, sf0001):
    estate = Estate(spark, sf0001)
    counted = dl.delivery_row_counts(estate.landed_files, estate.staff_rows, estate.text_lines)
    assert grouped_before_the_shuffle_by("_groupingexpression", plan_of(counted)) == [False, False]
    assert grouped_before_the_shuffle_by("_groupingexpression", plan_of(cu.dedup_delivery_rows(estate.staff_rows))) == [False]
    changes = plan_of(cu.staff_changes(estate.landed_files, estate.staff_rows))
    assert grouped_before_the_shuffle_by("employee", changes) == [False]


def test_counting_written_records_spreads_them_first(spark, sf0001):
    plan = plan_of(reconciliation.rule_count_post(spark, sf0001))
    assert grouped_before_the_shuffle_by("_groupingexpression", plan) == [False, False]


def test_rules_over_control_tables_read_no_records(spark, sf0001):
    assert "employee_id" not in plan_of(reconciliation.rule_file_size(spark, sf0001))
    plan = plan_of(reconciliation.rule_missing_file(spark, sf0001))
    assert "staff_rows" not in plan and "text_lines" not in plan


def test_a_repeated_run_logs_its_errors_once(spark, sf0001):
    audit = new_run_dir(spark, "errors")
    first = runs.error_log(spark, sf0001, "run-1", audit=audit).count()
    again = runs.error_log(spark, sf0001, "run-1", audit=audit)
    assert first > 0 and again.count() == first == again.select("file_id").distinct().count()


def test_validation_appends_its_rows_to_the_rule_log(spark, sf0001):
    audit = new_run_dir(spark, "audit")
    rows = reconciliation.validate_job_deliveries(spark, sf0001, audit=audit, created_by="tester")
    log = spark.read.parquet(f"{audit}/rule_log")
    assert log.count() == rows.count() > 0
    assert [r.created_by for r in log.select("created_by").distinct().collect()] == ["tester"]


def test_folders_are_listed_by_few_tasks(spark):
    few = 4 * spark.sparkContext.defaultParallelism
    root = new_run_dir(spark, "folders")
    rows = spark.range(few + 40).select(F.col("id").alias("file_id"), F.lit("line").alias("line"))
    rows.coalesce(1).write.partitionBy("file_id").text(root)
    spark.sparkContext.setJobGroup("listing", "list the folders")
    lines = sf.scan_lines(spark, root)
    told = spark.sparkContext.statusTracker()
    stages = [told.getStageInfo(s) for job in told.getJobIdsForGroup("listing") for s in told.getJobInfo(job).stageIds]
    spark.sparkContext.setJobGroup("counting", "count the lines")
    assert 0 < max(s.numTasks for s in stages) <= few
    assert lines.count() == few + 40


def test_lines_are_numbered_without_a_shuffle_of_them(spark, no_broadcast):
    root = new_run_dir(spark, "lines")
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "file_id bigint, line string")
    rows.coalesce(1).write.partitionBy("file_id").text(root)
    lines = sf.read_delivery_lines(spark, root)
    assert "SortMergeJoin" not in plan_of(lines)
    assert sorted(tuple(r) for r in lines.collect()) == [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]


def test_replacing_fills_a_new_zone_and_swaps_partitions_later(spark):
    path = new_run_dir(spark, "zone")

    def write(rows):
        write_partitioned(spark.createDataFrame(rows, "id bigint, part string"), path, ["part"], mode="replace")
        return sorted((r.id, r.part) for r in spark.read.parquet(path).collect())

    assert write([(1, "a"), (2, "b")]) == [(1, "a"), (2, "b")]
    assert write([(3, "b")]) == [(1, "a"), (3, "b")]


def test_each_task_writes_neighbouring_folders(spark, tmp_path):
    rows = [(n, f"s{n % 2}", f"{n // 2 % 5:02d}", n) for n in range(200)]
    df = spark.createDataFrame(rows, "id bigint, source string, hour string, file_id bigint")
    write_partitioned(df, f"{tmp_path}/zone", ["source", "hour", "file_id"])
    files = sorted((tmp_path / "zone").rglob("*.parquet"), key=lambda f: (f.parts[-4:-2], int(f.parent.name.split("=")[1])))
    tasks = [int(f.name.split("-")[1]) for f in files]
    assert len(tasks) == 200
    assert tasks == sorted(tasks) and len(set(tasks)) > 1


def test_tabular_files_are_read_once_to_probe_them(spark, tmp_path):
    df = spark.createDataFrame([(*["1"] * len(sf.STAFF_PAYLOAD), 7)], ", ".join([*[f"{c} string" for c in sf.STAFF_PAYLOAD], "file_id bigint"]))
    df.write.partitionBy("file_id").option("header", True).csv(f"{tmp_path}/csv")
    probed = sf.probe_deliveries(spark, f"{tmp_path}/csv", "csv", amount=F.col("salary").cast("decimal(38,6)"))
    assert plan_of(probed).count("FileScan csv") == 1
    assert [tuple(r) for r in probed.collect()] == [(7, 1, 1, 1, False)]


def test_a_line_is_parsed_in_one_step_before_its_amount_is_read(spark):
    lines = spark.createDataFrame([(1, '{"salary": 5}')], "file_id bigint, line string")
    formats = spark.createDataFrame([(1, "json")], "file_id bigint, format string")
    measured = dl.line_measures(lines, formats, with_distinct=False)
    # An element's fault and its amount are asked for once each, though the amount is used several times.
    assert plan_of(measured).count("from_xml") == 2
    assert [(r["records"], r["exact_total"]) for r in measured.collect()] == [(1, 5)]


def test_counted_records_are_told_apart_by_their_digests(spark):
    rows = [(1, "1", "2:x", "5"), (1, "1:2", "x", "5"), (1, None, "", "5"), (1, "", None, "5"), (1, "", None, "5"), (1, "-", None, "5")]
    names = {"employee_id": 1, "full_name": 2, "salary": 3}
    staff = [(r[0], *[r[names[c]] if c in names else None for c in sf.STAFF_PAYLOAD]) for r in rows]
    df = spark.createDataFrame(staff, "file_id bigint, " + ", ".join(f"{c} string" for c in sf.STAFF_PAYLOAD))
    measured = dl.staff_measures(df)
    assert [(r["records"], r["distinct_records"], r["exact_total"], r["written_total"]) for r in measured.collect()] == [(6, 5, 30, 25)]
    # The texts themselves stay where they are read.
    sent = re.search(r"Exchange hashpartitioning\(_groupingexpression.*\n.*?Project \[(.*)\]", plan_of(measured))
    assert sent and "sha2" in sent[1]


def test_column_profiles_send_nothing_of_the_delivery_but_its_id(spark):
    staff = [(1, "E", *[None] * 3, "17-06-03", *[None] * 3)] * 2 + [(2, "F", *[None] * 7)]
    rows = spark.createDataFrame(staff, "file_id bigint, " + ", ".join(f"{c} string" for c in sf.STAFF_PAYLOAD))
    landed = spark.createDataFrame([(1, "a_20260105T120000.csv"), (2, "a.csv")], "file_id bigint, file_name string")
    curated = cu.curated_payload(landed, rows)
    assert curated.columns == cu.STAFF_COLUMNS
    assert [(r["file_id"], r["hire_date"]) for r in curated.collect()] == [(1, "06-17-2003")]
    profile = pf.profile_columns(curated)
    assert re.search(r"_groupingexpression.*column_name", plan_of(profile)) is None
    assert {r["column_name"] for r in profile.collect()} == set(sf.STAFF_PAYLOAD)
