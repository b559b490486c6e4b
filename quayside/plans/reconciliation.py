"""Reconciliation jobs over a folder of estate tables.

Each function takes a session and the folder holding the estate tables
(``<name>.parquet``) and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import deliveries as dl
from quayside.operators import expectations as ex
from quayside.operators import feeds
from quayside.operators import jobs as jb
from quayside.operators import rules as rl
from quayside.session import new_run_dir, read_table
from quayside.sinks.audit import append_rule_log
from quayside.sinks.files import stored


class Estate:
    """Lazy handles on the estate tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def manifest(
        self, balance_column: str = "salary", with_distinct: bool = True, with_measures: bool = True
    ) -> DataFrame:
        return ex.delivery_manifest(
            self.landed_files,
            self.staff_rows,
            self.text_lines,
            self.declared_deliveries,
            self.feed_contracts,
            balance_column,
            with_distinct,
            with_measures,
        )

    def rule_results(self, scale: int = 0, lake_label: str = "ADLS", rule_ids=None) -> DataFrame:
        # Records are read only for rules that compare them, and their distinct ones only for rules 8 and 9.
        wanted = set(rule_ids or rl.RULE_IDS)
        manifest = self.manifest(
            with_distinct=bool(wanted & {8, 9}), with_measures=not wanted <= rl.CONTROL_TABLE_RULES
        )
        return rl.rule_results(manifest, self.declared_deliveries, scale, lake_label, rule_ids)

    def job_log(self, job_name: str, lake_label: str = "ADLS", created_time=None, created_by=None) -> DataFrame:
        """Rule-log rows of one job, evaluating only the rules it has."""
        assigned = jb.resolved_job_rules(self.etl_jobs, self.job_rules, job_name)
        rule_ids = sorted(r["rule_id"] for r in assigned.collect())  # nine at most
        # Without a rule the log is empty, whichever rule is evaluated: take one that reads no records.
        results = self.rule_results(lake_label=lake_label, rule_ids=rule_ids or [4])
        return rl.job_rule_log(results, self.etl_jobs, self.job_rules, job_name, created_time, created_by)


def parse_delivery_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split every landed file name; flag names that do not parse."""
    return dl.parse_delivery_names(Estate(spark, tables_dir).landed_files)


def delivery_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct records of every valid, supported delivery."""
    e = Estate(spark, tables_dir)
    return dl.delivery_row_counts(e.landed_files, e.staff_rows, e.text_lines)


def delivery_balance_totals(spark: SparkSession, tables_dir: str, balance_column: str = "salary") -> DataFrame:
    """Exact and truncated balance totals of every supported delivery."""
    e = Estate(spark, tables_dir)
    return dl.delivery_balance_totals(e.landed_files, e.staff_rows, e.text_lines, balance_column)


def object_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid delivery with its chosen declaration and contract."""
    e = Estate(spark, tables_dir)
    return ex.object_expectations(e.landed_files, e.declared_deliveries, e.feed_contracts)


def delivery_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest every rule reads."""
    return Estate(spark, tables_dir).manifest(with_distinct=False).select(*ex.MANIFEST_COLUMNS)


def conflicting_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries declared more than once and which declaration wins."""
    e = Estate(spark, tables_dir)
    return ex.conflicting_declarations(e.landed_files, e.declared_deliveries)


def undeclared_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed but undeclared deliveries, and declared ones that never landed."""
    e = Estate(spark, tables_dir)
    return ex.undeclared_deliveries(e.landed_files, e.declared_deliveries)


def missing_expected_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracted objects without any valid delivery."""
    e = Estate(spark, tables_dir)
    return ex.missing_expected_objects(e.landed_files, e.declared_deliveries, e.feed_contracts)


def resolve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested job name resolved to an id, or why it cannot be."""
    e = Estate(spark, tables_dir)
    return jb.resolve_job(e.batch_requests, e.etl_jobs)


def assigned_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job's reconciliation rules, once per assignment."""
    e = Estate(spark, tables_dir)
    return jb.assigned_rules(e.etl_jobs, e.job_rules)


def _single_rule(spark: SparkSession, tables_dir: str, rule_id: int, scale: int = 0) -> DataFrame:
    e = Estate(spark, tables_dir)
    return e.rule_results(scale, rule_ids=[rule_id]).select(*rl.SINGLE_RULE_COLUMNS)


def rule_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 1: declared record count equals the records delivered."""
    return _single_rule(spark, tables_dir, 1)


def rule_balance(spark: SparkSession, tables_dir: str, scale: int = 0) -> DataFrame:
    """Rule 2: declared balance equals the delivery total, both truncated."""
    return _single_rule(spark, tables_dir, 2, scale)


def rule_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 3: record count within the contract's bounds."""
    return _single_rule(spark, tables_dir, 3)


def rule_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 4: the logical object name was declared at all."""
    return _single_rule(spark, tables_dir, 4)


def rule_file_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 5: declared size equals the contract's expected size."""
    return _single_rule(spark, tables_dir, 5)


def rule_file_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 6: arrival on time or delayed against the contract."""
    return _single_rule(spark, tables_dir, 6)


def rule_missing_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 7: arrival strictly within the buffer around the expected time."""
    return _single_rule(spark, tables_dir, 7)


def rule_count_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 8: declared count equals the records written, repeats removed."""
    return _single_rule(spark, tables_dir, 8)


def rule_balance_post(spark: SparkSession, tables_dir: str, scale: int = 0) -> DataFrame:
    """Rule 9: declared balance equals the total of the records written."""
    return _single_rule(spark, tables_dir, 9, scale)


def reconcile_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules 1 to 3 for every delivery in one pass; nothing is written."""
    e = Estate(spark, tables_dir)
    return rl.reconcile(e.manifest(with_distinct=False), e.declared_deliveries)


def validate_job_deliveries(
    spark: SparkSession,
    tables_dir: str,
    job_name: str = "hr_file_landing",
    lake_label: str = "ADLS",
    audit: str | None = None,
    created_time: dt.datetime | None = None,
    created_by: str = "quayside",
) -> DataFrame:
    """Rule-log rows of one job: every assigned rule for every manifest row.

    The rows are appended to the rule log in ``audit``, by default a folder
    of this run."""
    stamp = F.lit(created_time or dt.datetime.now()).cast("timestamp_ntz")
    log = Estate(spark, tables_dir).job_log(job_name, lake_label, stamp, created_by)
    run = new_run_dir(spark, "validation")
    append_rule_log(log, run)
    rows = spark.read.parquet(f"{run}/rule_log")
    if audit is not None:
        append_rule_log(rows, audit)
    return rows.select(*rl.VALIDATION_COLUMNS)


def rule_summary(spark: SparkSession, tables_dir: str, job_name: str = "hr_file_landing") -> DataFrame:
    """One ordered message line per delivery for a job's rule results."""
    return rl.rule_summary(Estate(spark, tables_dir).job_log(job_name))


def daily_job_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks passed and failed per job, stamp date and rule."""
    e = Estate(spark, tables_dir)
    return rl.daily_job_scorecard(e.rule_results(), e.etl_jobs, e.job_rules)


def daily_volume_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and records per logical object and stamp date."""
    e = Estate(spark, tables_dir)
    m = dl.delivery_measures(e.landed_files, e.staff_rows, e.text_lines, with_distinct=False)
    return m.groupBy("object_name", F.to_date("stamp").alias("stamp_date")).agg(
        F.count_distinct("file_id").alias("deliveries"),
        F.sum("records").alias("records"),
        F.min("records").alias("min_records"),
        F.max("records").alias("max_records"),
    )


def arrival_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed contract's arrival window as times of day."""
    from quayside.functions.values import hhmmss, seconds_of_day

    c = Estate(spark, tables_dir).feed_contracts
    expected = seconds_of_day(F.col("expected_time"))
    buffer_s = F.col("buffer_minutes") * 60
    return c.select(
        "object_name",
        "buffer_minutes",
        hhmmss(expected - buffer_s).alias("lo"),
        hhmmss(expected).alias("expected"),
        hhmmss(expected + buffer_s).alias("hi"),
    )


def rule_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job, rule and cause: how many delivery checks failed."""
    e = Estate(spark, tables_dir)
    return rl.rule_failure_reasons(e.rule_results(), e.etl_jobs, e.job_rules)


def propose_feed_contracts(spark: SparkSession, tables_dir: str, share: float = 0.9) -> DataFrame:
    """Row bounds, size and arrival window that ``share`` of each feed's deliveries kept."""
    e = Estate(spark, tables_dir)
    counts = dl.delivery_measures(e.landed_files, e.staff_rows, e.text_lines, with_distinct=False).select("file_id", "records")
    told = ex.object_expectations(e.landed_files, e.declared_deliveries, e.feed_contracts)
    seen = told.join(counts, "file_id").select("object_name", "records", "arrival_time", "declared_size")
    return feeds.propose_contracts(stored(seen, new_run_dir(spark, "past-deliveries")), share)


def match_unnamed_declarations(spark: SparkSession, tables_dir: str, max_minutes: int = 60) -> DataFrame:
    """Deliveries that no declaration names, each with the closest unnamed declaration of its object."""
    e = Estate(spark, tables_dir)
    declared = e.declared_deliveries
    measured = dl.delivery_measures(e.landed_files, e.staff_rows, e.text_lines, keep=["landed_time"], with_distinct=False)
    named = declared.where(F.col("delivery").isNotNull()).select(F.col("delivery").alias("file_name"))
    unnamed = measured.select("file_id", "file_name", "object_name", "landed_time", "records").join(named, "file_name", "left_anti")
    return feeds.match_declarations(
        stored(unnamed.drop("file_name"), new_run_dir(spark, "unnamed")), declared.where(F.col("delivery").isNull()), max_minutes
    )
