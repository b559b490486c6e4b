"""What a series of deliveries tells over time: versions of each employee's record, and days without a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.names import delivery_name_parts
from quayside.functions.values import plain_decimal
from quayside.operators.curation import curated_payload
from quayside.operators.deliveries import distinct_records, valid_deliveries
from quayside.operators.records import curated_records, delivery_records

STATE = ["name", "dept", "hire_date", "salary"]


def staff_states(landed_files: DataFrame, staff_rows: DataFrame, text_lines: DataFrame) -> DataFrame:
    """Distinct staff records of every curated delivery, in one layout for all formats."""
    tabular = curated_payload(landed_files, staff_rows).select(
        "file_id",
        "employee_id",
        F.col("full_name").alias("name"),
        F.col("dept_code").alias("dept"),
        "hire_date",
        plain_decimal("salary", 18, 2).alias("salary"),
    )
    nested = curated_records(landed_files, delivery_records(landed_files, text_lines)).select("file_id", "employee_id", *STATE)
    records = tabular.unionByName(nested).where(F.col("employee_id").isNotNull())
    return distinct_records(records, ["file_id", "employee_id", *STATE]).drop("copies")


def staff_versions(states: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every version of each employee's record, and from when to when it held.

    An employee's records in one delivery are its state; a version lasts while
    successive deliveries that hold the employee have the same state.  States
    are compared by a fingerprint, one row per employee and delivery, so an id
    that many records share is never gathered whole."""
    deliveries = valid_deliveries(landed_files).select("file_id", "object_name", "stamp")
    # Hashes skip nulls, so the pattern of nulls is hashed along.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in STATE])
    prints = (
        states.select("file_id", "employee_id", *[F.xxhash64(F.lit(seed), nulls, *STATE).alias(f"h{seed}") for seed in (0, 1)])
        .groupBy("file_id", "employee_id")
        .agg(F.struct(F.count("*"), F.bit_xor("h0"), F.bit_xor("h1")).alias("print"))
        .join(deliveries, "file_id")
    )
    employee = Window.partitionBy("object_name", "employee_id")
    order = employee.orderBy("stamp", "file_id")
    begins = ~F.lag("print").over(order).eqNullSafe(F.col("print"))
    numbered = prints.withColumn("begins", begins).withColumn("version", F.sum(F.col("begins").cast("int")).over(order).cast("int"))
    versions = numbered.groupBy("object_name", "employee_id", "version").agg(
        F.min(F.struct("stamp", "file_id")).alias("first"), F.count("*").alias("deliveries")
    )
    dated = versions.select(
        "object_name",
        "employee_id",
        "version",
        F.col("first.stamp").alias("valid_from"),
        F.lead("first.stamp").over(employee.orderBy("version")).alias("valid_to"),
        "deliveries",
        F.col("first.file_id").alias("file_id"),
    )
    return dated.join(states, ["file_id", "employee_id"]).select(
        "object_name", "employee_id", "version", *STATE, "valid_from", "valid_to", "deliveries"
    )


def missed_days(landed_files: DataFrame, contracts: DataFrame, declared: DataFrame) -> DataFrame:
    """Per contracted object: the longest stretches of dates without a valid
    delivery, between the first and the last date on which anything came, and
    on how many of them a declaration announced one.

    Stretches are the gaps between successive dates, so dates without a
    delivery are never listed one by one."""
    days = valid_deliveries(landed_files).select("object_name", F.to_date("stamp").alias("day")).distinct()
    objects = contracts.select("object_name").distinct()
    ends = [days.select(bound).scalar() for bound in (F.date_sub(F.min("day"), 1), F.date_add(F.max("day"), 1))]
    bounds = objects.select("object_name", F.explode(F.array(*ends)).alias("day")).where("day is not null")
    dates = days.join(objects, "object_name", "left_semi").unionByName(bounds)
    following = F.lead("day").over(Window.partitionBy("object_name").orderBy("day"))
    gaps = dates.withColumn("following", following).select(
        "object_name",
        F.date_add("day", 1).alias("from_date"),
        F.date_sub("following", 1).alias("to_date"),
        (F.date_diff("following", "day") - 1).cast("bigint").alias("days"),
    )
    gaps = gaps.where(F.col("days") > 0)
    parts = delivery_name_parts("delivery")
    announced = declared.select(
        parts["valid"].alias("valid"), parts["object_name"].alias("object_name"), F.to_date(parts["stamp"]).alias("day")
    )
    announced = announced.where("valid").select("object_name", "day").distinct()
    within = F.count_if(F.col("day").between(F.col("from_date"), F.col("to_date")))
    keys = ["object_name", "from_date", "to_date", "days"]
    return gaps.join(announced, "object_name", "left").groupBy(*keys).agg(within.alias("announced_days"))
