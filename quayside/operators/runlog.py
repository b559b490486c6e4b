"""Run logs: run statistics, error rows and what earlier runs tell us."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.deliveries import with_format, parse_delivery_names

EVENT_CONTENT = ["job_run_id", "execution_run_id", "job_name", "file_name", "status", "event_time"]
CLOSING = ["Completed", "Failed"]
ERROR_CODE = 500


def distinct_events(run_events: DataFrame) -> DataFrame:
    """Events with re-appended copies (same content, new event id) removed."""
    return run_events.select(*EVENT_CONTENT).distinct()


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.when(micros >= 0, F.floor(micros / 1000000)).otherwise(F.ceil(micros / 1000000)).cast("bigint")


def runs(run_events: DataFrame) -> DataFrame:
    """One row per run (``job_run_id``): job, delivery, start, close and outcome."""
    ev = distinct_events(run_events)
    started = F.col("status") == "Started"
    closing = F.col("status").isin(CLOSING)
    per_run = ev.groupBy("job_run_id").agg(
        F.min(F.when(started, F.struct("event_time", "job_name", "file_name"))).alias("s"),
        F.min("job_name").alias("any_job"),
        F.min("file_name").alias("any_file"),
        F.min(F.when(closing, F.struct("event_time", "status"))).alias("c"),
        F.max(F.when(F.col("status") == "Completed", 1).otherwise(0)).alias("completed"),
        F.max(F.when(F.col("status") == "Failed", 1).otherwise(0)).alias("failed"),
    )
    return per_run.select(
        "job_run_id",
        F.coalesce("s.job_name", "any_job").alias("job_name"),
        F.coalesce("s.file_name", "any_file").alias("file_name"),
        F.col("s.event_time").alias("started_time"),
        F.col("c.event_time").alias("closed_time"),
        F.col("completed").cast("boolean").alias("completed"),
        F.col("failed").cast("boolean").alias("failed"),
    )


def run_duration_stats(run_events: DataFrame) -> DataFrame:
    """Per job: runs by outcome and whole-second durations of finished runs.

    The median is the lower middle value, found from a per-(job, duration)
    count table with a running total, so no job's durations are gathered
    into one array."""
    r = runs(run_events).withColumn(
        "seconds",
        F.when(
            F.col("closed_time").isNotNull() & F.col("started_time").isNotNull(),
            whole_seconds_between(F.col("started_time"), F.col("closed_time")),
        ),
    )
    per_job = r.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("completed").alias("completed"),
        F.count_if("failed").alias("failed"),
        F.count_if(~F.col("completed") & ~F.col("failed")).alias("unfinished"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.count("seconds").alias("finished"),
    )
    per_duration = r.where(F.col("seconds").isNotNull()).groupBy("job_name", "seconds").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("job_name").orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_duration.withColumn("upto", F.sum("k").over(w)).join(per_job.select("job_name", "finished"), "job_name")
    median = cum.where(F.col("upto") * 2 >= F.col("finished")).groupBy("job_name").agg(F.min("seconds").alias("median_seconds"))
    return per_job.join(median, "job_name", "left").select(
        "job_name",
        F.col("runs").cast("bigint").alias("runs"),
        F.col("completed").cast("bigint").alias("completed"),
        F.col("failed").cast("bigint").alias("failed"),
        F.col("unfinished").cast("bigint").alias("unfinished"),
        "min_seconds",
        "max_seconds",
        "median_seconds",
    )


def resume_interrupted_runs(run_events: DataFrame) -> DataFrame:
    """Per job and delivery whose latest run started but never closed."""
    r = runs(run_events).where(F.col("started_time").isNotNull())
    finished = F.col("completed") | F.col("failed")
    latest = r.groupBy("job_name", "file_name").agg(
        F.max(F.struct("started_time", "job_run_id", finished.alias("finished"))).alias("l")
    )
    return latest.where(~F.col("l.finished")).select(
        "job_name", "file_name", F.col("l.job_run_id").alias("job_run_id"), F.col("l.started_time").alias("started_time")
    )


def landing_failures(landed_files: DataFrame) -> DataFrame:
    """Distinct landed files that cannot be landed: bad name or format."""
    named = with_format(parse_delivery_names(landed_files, ["directory_name", "share_name"]))
    error_type = F.when(~F.col("valid"), F.lit("InvalidName")).when(F.col("format").isNull(), F.lit("UnsupportedFormat"))
    message = (
        F.when(
            ~F.col("valid"),
            F.concat(F.lit("file name does not match <source>_<yyyyMMdd>T<HHmmss>.<ext>: '"), F.col("file_name"), F.lit("'")),
        )
        .otherwise(F.concat(F.lit("unsupported file format '"), F.col("ext"), F.lit("' for '"), F.col("file_name"), F.lit("'")))
    )
    return named.withColumn("error_type", error_type).where(F.col("error_type").isNotNull()).withColumn("error_message", message)


def error_rows(
    failures: DataFrame,
    object_run_id: str,
    execution_run_id: str,
    created_time: Column | None = None,
) -> DataFrame:
    """Error-log rows for failed files: one per ``file_id``, with an id that
    is unique and stable, so a retried task writes the same row again."""
    created = created_time if created_time is not None else F.localtimestamp()
    return failures.select(
        "file_id",
        F.concat_ws("-", F.lit(execution_run_id), F.lit(object_run_id), F.col("file_id").cast("string")).alias("error_id"),
        F.lit(object_run_id).alias("object_run_id"),
        F.col("file_name").alias("object_name"),
        F.lit(execution_run_id).alias("execution_run_id"),
        "error_type",
        F.lit(ERROR_CODE).cast("int").alias("error_code"),
        "error_message",
        created.cast("timestamp_ntz").alias("created_time"),
    )


def error_log(
    landed_files: DataFrame,
    object_run_id: str = "run-0",
    execution_run_id: str = "exec-0",
    created_time: Column | None = None,
) -> DataFrame:
    """Error rows for every landed file that cannot be landed."""
    return error_rows(landing_failures(landed_files), object_run_id, execution_run_id, created_time)


def landing_lateness(landed_files: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Per logical object: how long after their stamp deliveries landed.

    Lateness is whole minutes from the name's stamp to ``landed_time``; the
    median is the lower middle value, found from a per-(object, minutes)
    count table with a running total rather than by gathering values."""
    from quayside.operators.deliveries import valid_deliveries

    named = valid_deliveries(landed_files, ["landed_time"])
    minutes = F.floor(whole_seconds_between(F.col("stamp"), F.col("landed_time")) / 60).cast("bigint")
    d = named.select("object_name", minutes.alias("minutes"))
    per_object = d.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("minutes") > late_after_minutes).alias("late_deliveries"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    per_value = d.groupBy("object_name", "minutes").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("object_name").orderBy("minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_value.withColumn("upto", F.sum("k").over(w)).join(per_object.select("object_name", "deliveries"), "object_name")
    median = cum.where(F.col("upto") * 2 >= F.col("deliveries")).groupBy("object_name").agg(
        F.min("minutes").alias("median_minutes")
    )
    return per_object.join(median, "object_name", "left").select(
        "object_name",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("late_deliveries").cast("bigint").alias("late_deliveries"),
        "min_minutes",
        "median_minutes",
        "max_minutes",
    )
