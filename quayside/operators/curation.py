"""Curation of tabular staff deliveries.

Curation keeps one copy of each row repeated *within* a delivery, rewrites
``hire_date`` from ``dd-MM-yy`` to ``MM-dd-yyyy`` text and files rows under
their delivery's stamp hour.  De-duplication runs on (file_id, payload)
before any rewrite, so curating deliveries together or one by one gives the
same rows, and the shuffle is keyed on the whole row -- a delivery holding a
third of all rows still spreads over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.values import ddmmyy_to_date, plain_decimal, plain_decimal_text
from quayside.operators.deliveries import distinct_records, tabular_staff_rows, valid_deliveries
from quayside.schemas import STAFF_PAYLOAD, TABULAR_FORMATS

STAFF_COLUMNS = ["file_id", *STAFF_PAYLOAD]


def cast_staff_columns(staff_rows: DataFrame) -> DataFrame:
    """Typed staff rows: decimal(18,2) salary and a calendar hire date;
    unreadable values become null, no row is dropped."""
    return staff_rows.select(
        *[
            plain_decimal("salary", 18, 2).alias("salary")
            if c == "salary"
            else ddmmyy_to_date("hire_date").alias("hire_date")
            if c == "hire_date"
            else F.col(c)
            for c in STAFF_COLUMNS
        ]
    )


def standardized_hire_date(pivot_year: int = 2000):
    """``hire_date`` rewritten as ``MM-dd-yyyy`` text, null when unreadable."""
    return F.date_format(ddmmyy_to_date("hire_date", pivot_year), "MM-dd-yyyy")


def standardize_hire_date(staff_rows: DataFrame, pivot_year: int = 2000) -> DataFrame:
    """Every staff row with its original and standardized hire date."""
    return staff_rows.select(
        "file_id",
        "employee_id",
        F.col("hire_date").alias("hire_date_raw"),
        standardized_hire_date(pivot_year).alias("hire_date"),
    )


def bad_hire_dates(landed_files: DataFrame, staff_rows: DataFrame, pivot_year: int = 2000) -> DataFrame:
    """Quarantine: rows of valid tabular deliveries whose non-null hire date
    curation cannot read, as sent."""
    rows = tabular_staff_rows(landed_files, staff_rows)
    bad = F.col("hire_date").isNotNull() & ddmmyy_to_date("hire_date", pivot_year).isNull()
    return rows.where(bad).select("file_id", "employee_id", "hire_date")


def bad_amounts(landed_files: DataFrame, staff_rows: DataFrame, balance_column: str = "salary") -> DataFrame:
    """Quarantine: rows of valid tabular deliveries whose non-null balance
    value is not a plain decimal number, as sent."""
    rows = tabular_staff_rows(landed_files, staff_rows)
    bad = F.col(balance_column).isNotNull() & plain_decimal_text(balance_column).isNull()
    return rows.where(bad).select("file_id", "employee_id", F.col(balance_column).alias("salary"))


def dedup_delivery_rows(staff_rows: DataFrame) -> DataFrame:
    """One row per distinct (file_id, payload); repeats across deliveries stay."""
    return distinct_records(staff_rows, STAFF_COLUMNS).drop("copies")


def curated_payload(landed_files: DataFrame, staff_rows: DataFrame, pivot_year: int = 2000) -> DataFrame:
    """The rows of :func:`curated_rows` with their ``file_id`` alone, for uses
    that need nothing else of the delivery: its columns are not shuffled along."""
    deliveries = valid_deliveries(landed_files).where(F.col("format").isin(TABULAR_FORMATS)).select("file_id")
    distinct = dedup_delivery_rows(staff_rows.join(deliveries, "file_id", "left_semi"))
    return distinct.withColumn("hire_date", standardized_hire_date(pivot_year))


def curated_rows(landed_files: DataFrame, staff_rows: DataFrame, pivot_year: int = 2000) -> DataFrame:
    """Curated rows of every valid tabular delivery, with delivery columns
    (``source``, ``file_name``, ``stamp``) and zero-padded hour parts."""
    rows = tabular_staff_rows(landed_files, staff_rows)
    distinct = distinct_records(rows, [*STAFF_COLUMNS, "source", "file_name", "stamp"])
    return distinct.select(
        *[standardized_hire_date(pivot_year).alias(c) if c == "hire_date" else F.col(c) for c in STAFF_COLUMNS],
        "source",
        "file_name",
        "stamp",
        F.date_format("stamp", "yyyy").alias("year"),
        F.date_format("stamp", "MM").alias("month"),
        F.date_format("stamp", "dd").alias("day"),
        F.date_format("stamp", "HH").alias("hour"),
    )


CURATED_COLUMNS = [*STAFF_COLUMNS, "year", "month", "day", "hour"]


def reject_counts(landed_files: DataFrame, staff_rows: DataFrame, curated: DataFrame | None = None) -> DataFrame:
    """Per valid tabular delivery: rows read, rows curated, rows removed.

    ``curated`` is the curated output (read back after the write when there
    is one); by default the curated rows are derived here."""
    deliveries = valid_deliveries(landed_files).where(F.col("format").isin("csv", "parquet")).select("file_id")
    read = staff_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("source_count"))
    cur = curated if curated is not None else curated_payload(landed_files, staff_rows)
    written = cur.groupBy("file_id").agg(F.count(F.lit(1)).alias("target_count"))
    out = deliveries.join(read, "file_id", "left").join(written, "file_id", "left")
    s = F.coalesce("source_count", F.lit(0)).cast("bigint")
    t = F.coalesce("target_count", F.lit(0)).cast("bigint")
    return out.select("file_id", s.alias("source_count"), t.alias("target_count"), (s - t).alias("reject_count"))


def cross_delivery_duplicates(landed_files: DataFrame, staff_rows: DataFrame) -> DataFrame:
    """Per object: how many payload rows recur across its deliveries.

    Rows are first folded per (object, payload, delivery), then per
    (object, payload); only counts travel to the per-object fold."""
    rows = tabular_staff_rows(landed_files, staff_rows)
    per_delivery = distinct_records(rows, ["object_name", *STAFF_PAYLOAD, "file_id"])
    per_row = per_delivery.groupBy("object_name", *STAFF_PAYLOAD).agg(
        F.sum("copies").alias("n"), F.count(F.lit(1)).alias("deliveries")
    )
    return per_row.groupBy("object_name").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("deliveries") >= 2).alias("shared_rows"),
        F.max("deliveries").alias("max_deliveries"),
    )


def approx_distinct_employees(landed_files: DataFrame, staff_rows: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per object: exact rows and a HyperLogLog estimate of distinct
    employee ids (relative standard error about 0.4% at ``lg_k`` 16).
    Sketches merge across partitions, so a busy object never gathers its
    ids in one place."""
    rows = tabular_staff_rows(landed_files, staff_rows)
    return rows.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "employee_id"), lg_k)), F.lit(0)).cast("double").alias(
            "approx_employees"
        ),
    )


def staff_changes(landed_files: DataFrame, staff_rows: DataFrame) -> DataFrame:
    """Per tabular delivery: employees who joined, departed, changed or stayed
    the same since the object's previous delivery (by stamp, then file id).

    An employee's rows in one delivery are folded into a fingerprint that
    depends neither on their order nor on repeats.  Each fingerprint is told to
    its own delivery and to the next one, so employees are compared by one
    grouping on delivery and employee, and no object is gathered in one task."""
    deliveries = valid_deliveries(landed_files).where(F.col("format").isin("csv", "parquet"))
    order = Window.partitionBy("object_name").orderBy("stamp", "file_id")
    chain = deliveries.select(
        "object_name", "file_id", F.lag("file_id").over(order).alias("previous_file_id"), F.lead("file_id").over(order).alias("next_file_id")
    )
    # Hashes skip nulls, so the pattern of nulls is hashed along.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in STAFF_PAYLOAD])
    rows = distinct_records(staff_rows.where(F.col("employee_id").isNotNull()), STAFF_COLUMNS)
    prints = (
        rows.select("file_id", "employee_id", *[F.xxhash64(F.lit(seed), nulls, *STAFF_PAYLOAD).alias(f"h{seed}") for seed in (0, 1)])
        .groupBy("file_id", "employee_id")
        .agg(F.struct(F.count("*"), F.bit_xor("h0"), F.bit_xor("h1")).alias("print"))
    )
    own, following = (F.struct(F.col(c).alias("at"), F.lit(c == "file_id").alias("own")) for c in ("file_id", "next_file_id"))
    told = prints.join(chain.select("file_id", "next_file_id"), "file_id").select(
        "employee_id", "print", F.explode(F.array(own, following)).alias("to")
    )
    # A key has two rows at most, so they are spread before they are grouped.
    spread = told.where(F.col("to.at").isNotNull()).withColumn("employee", F.struct("to.at", "employee_id")).repartition("employee")
    employees = spread.groupBy("employee").agg(
        F.max(F.when(F.col("to.own"), F.col("print"))).alias("here"), F.max(F.when(~F.col("to.own"), F.col("print"))).alias("there")
    )
    here, there = F.col("here").isNotNull(), F.col("there").isNotNull()
    kinds = {
        "joined": here & ~there,
        "departed": there & ~here,
        "changed": here & there & (F.col("here") != F.col("there")),
        "unchanged": here & there & (F.col("here") == F.col("there")),
    }
    counts = employees.groupBy(F.col("employee.at").alias("file_id")).agg(*[F.count_if(kind).alias(name) for name, kind in kinds.items()])
    return chain.drop("next_file_id").join(counts, "file_id", "left").fillna(0, list(kinds)).select(
        "object_name", "file_id", "previous_file_id", *kinds
    )
