"""Run-log and lake jobs over a folder of estate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import history as hs
from quayside.operators import lake as lk
from quayside.operators import runlog as rg
from quayside.plans.reconciliation import Estate
from quayside.session import new_run_dir
from quayside.sinks.audit import append_errors
from quayside.sinks.files import stored


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: how earlier runs ended and how long finished ones took."""
    return rg.run_duration_stats(Estate(spark, tables_dir).run_events)


def resume_interrupted_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose latest run for a job started but never finished."""
    return rg.resume_interrupted_runs(Estate(spark, tables_dir).run_events)


def error_log(
    spark: SparkSession,
    tables_dir: str,
    object_run_id: str = "run-0",
    execution_run_id: str = "exec-0",
    audit: str | None = None,
) -> DataFrame:
    """One error row per landed file that cannot be landed.

    The rows are appended to the error table in ``audit``, by default a
    folder of this run; repeating a run there adds none twice."""
    audit = audit or new_run_dir(spark, "errors")
    rows = rg.error_log(Estate(spark, tables_dir).landed_files, object_run_id, execution_run_id)
    append_errors(rows, audit, object_run_id)
    return spark.read.parquet(f"{audit}/error_log").where(F.col("object_run_id") == object_run_id)


def high_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest modified_date already in the customer lake."""
    return lk.high_watermark(Estate(spark, tables_dir).crm_lake_customers)


def late_lake_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows an incremental load will never pick up."""
    e = Estate(spark, tables_dir)
    return lk.late_lake_rows(e.crm_customers, e.crm_lake_customers)


def upsert_customer_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state customer table after merging the source into the lake,
    written anew by each merge."""
    e = Estate(spark, tables_dir)
    merged = lk.upsert_snapshot(e.crm_customers, e.crm_lake_customers)
    return stored(merged, f"{new_run_dir(spark, 'current-state')}/customers")


def landing_lateness(spark: SparkSession, tables_dir: str, late_after_minutes: int = 60) -> DataFrame:
    """Per object: minutes between delivery stamps and landing, and how many landed late."""
    return rg.landing_lateness(Estate(spark, tables_dir).landed_files, late_after_minutes)


def compare_lake_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose current lake record differs from the source table, and in which columns."""
    e = Estate(spark, tables_dir)
    return lk.lake_differences(e.crm_customers, e.crm_lake_customers)


def missed_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days on which a contracted feed sent no file, and how many had been announced."""
    e = Estate(spark, tables_dir)
    return hs.missed_days(e.landed_files, e.feed_contracts, e.declared_deliveries)
