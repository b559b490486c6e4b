"""Audit tables: rule log, run statistics and error log.

Each is an append-only Parquet table under an audit folder, written once per
job step with all of that step's rows, never row by row.  A ``Started`` row
is appended before the work and the closing row after it, so a lone
``Started`` row marks an interrupted run.  A run repeated under its own id
adds only the rows that its earlier attempt did not log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.runlog import whole_seconds_between
from quayside.schemas import ERROR_LOG_SCHEMA, RULE_LOG_SCHEMA, RUN_STATS_SCHEMA
from quayside.session import path_exists


def _conform(df: DataFrame, schema) -> DataFrame:
    cols = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_rule_log(rows: DataFrame, audit: str) -> None:
    """Append rule-log rows (one per delivery and assigned rule)."""
    _conform(rows, RULE_LOG_SCHEMA).write.mode("append").parquet(f"{audit}/rule_log")


def _not_logged(rows: DataFrame, path: str, keys: list[str], of_run: Column) -> DataFrame:
    """``rows`` without those whose ``keys`` the run has already logged at ``path``."""
    spark = rows.sparkSession
    if not path_exists(spark, path):
        return rows
    return rows.join(spark.read.parquet(path).where(of_run).select(*keys), keys, "left_anti")


def append_run_stats(rows: DataFrame, audit: str, run_id: str | None = None) -> None:
    """Append run-statistics rows; with ``run_id``, only those that this run has not logged yet."""
    path, rows = f"{audit}/run_stats", _conform(rows, RUN_STATS_SCHEMA)
    if run_id is not None:
        rows = _not_logged(rows, path, ["job_run_id", "status"], F.col("job_run_id").startswith(run_id))
    _conform(rows, RUN_STATS_SCHEMA).write.mode("append").parquet(path)


def append_errors(rows: DataFrame, audit: str, run_id: str | None = None) -> None:
    """Append error-log rows; with ``run_id``, only those that this run has not logged yet."""
    path = f"{audit}/error_log"
    if run_id is not None:
        rows = _not_logged(rows, path, ["error_id"], F.col("object_run_id") == run_id)
    keep = ["file_id"] if "file_id" in rows.columns else []
    rows.select(*keep, *[f.name for f in ERROR_LOG_SCHEMA.fields]).write.mode("append").parquet(path)


def run_stats_rows(
    deliveries: DataFrame,
    job_run_id: str,
    execution_run_id: str,
    job_name: str,
    start_time: dt.datetime,
    status: str | Column = "Started",
    end_time: dt.datetime | None = None,
    target_root: str | None = None,
    job_id: Column | None = None,
    source_system: str = "FileShare",
    target_system: str = "ADLS",
) -> DataFrame:
    """Run-statistics rows for ``deliveries`` (file_id, file_name, optional
    directory_name, source, partition_path, source_count, target_count).

    Each delivery is its own run, ``<job_run_id>-<file_id>``; a column
    ``job_run_id`` of ``deliveries`` goes before the parameter.  ``Started``
    rows carry zero counts and no end time; closing rows carry the counts,
    the end time and whole seconds elapsed."""
    status_col = F.lit(status) if isinstance(status, str) else status
    closing = isinstance(status, Column) or status != "Started"
    cols = set(deliveries.columns)
    src_path = (
        F.concat_ws("/", F.col("directory_name"), F.col("file_name")) if "directory_name" in cols else F.col("file_name")
    )
    if "target_path" in cols:
        tgt_path = F.col("target_path")
    elif target_root is not None and {"source", "partition_path"} <= cols:
        tgt_path = F.concat_ws("/", F.lit(target_root), F.col("source"), F.col("partition_path"))
    else:
        tgt_path = F.lit(None).cast("string")
    start = F.lit(start_time).cast("timestamp_ntz")
    end = F.lit(end_time).cast("timestamp_ntz") if end_time is not None else F.lit(None).cast("timestamp_ntz")
    zero = F.lit(0).cast("bigint")
    src = F.col("source_count").cast("bigint") if "source_count" in cols else zero
    tgt = F.col("target_count").cast("bigint") if "target_count" in cols else zero
    return deliveries.select(
        "file_id",
        F.concat_ws("-", F.col("job_run_id") if "job_run_id" in cols else F.lit(job_run_id), F.col("file_id").cast("string")).alias(
            "job_run_id"
        ),
        F.lit(execution_run_id).alias("execution_run_id"),
        (job_id if job_id is not None else (F.col("job_id") if "job_id" in cols else F.lit(None))).cast("bigint").alias("job_id"),
        F.lit(job_name).alias("job_name"),
        F.lit(source_system).alias("source_system"),
        src_path.alias("source_path"),
        F.lit(target_system).alias("target_system"),
        (tgt_path if closing else F.lit(None).cast("string")).alias("target_path"),
        (src if closing else zero).alias("source_count"),
        (tgt if closing else zero).alias("target_count"),
        ((src - tgt) if closing else zero).alias("reject_count"),
        start.alias("start_time"),
        end.alias("end_time"),
        (whole_seconds_between(start, end).cast("int") if end_time is not None else F.lit(None).cast("int")).alias(
            "duration_seconds"
        ),
        status_col.alias("status"),
    )
