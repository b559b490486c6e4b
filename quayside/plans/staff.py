"""Staff-data jobs over a folder of estate tables: typing, quarantines,
de-duplication, resend measures and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.values import plain_decimal
from quayside.operators import curation as cu
from quayside.operators import deliveries as dl
from quayside.operators import history as hs
from quayside.operators import profile as pf
from quayside.operators import records as rc
from quayside.plans.reconciliation import Estate
from quayside.schemas import STAFF_PAYLOAD
from quayside.session import new_run_dir
from quayside.sinks.files import stored

QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def cast_staff_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows with a decimal salary and a calendar hire date."""
    return cu.cast_staff_columns(Estate(spark, tables_dir).staff_rows)


def standardize_hire_date(spark: SparkSession, tables_dir: str, pivot_year: int = 2000) -> DataFrame:
    """Hire dates rewritten from dd-MM-yy to MM-dd-yyyy text, every row kept."""
    return cu.standardize_hire_date(Estate(spark, tables_dir).staff_rows, pivot_year)


def bad_hire_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of staff rows whose hire date cannot be read, written as a table."""
    e = Estate(spark, tables_dir)
    return stored(cu.bad_hire_dates(e.landed_files, e.staff_rows), f"{new_run_dir(spark, 'quarantine')}/hire_dates")


def bad_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of staff rows whose salary is present but not a number, written as a table."""
    e = Estate(spark, tables_dir)
    return stored(cu.bad_amounts(e.landed_files, e.staff_rows), f"{new_run_dir(spark, 'quarantine')}/amounts")


def dedup_delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows with repeats inside a delivery removed."""
    return cu.dedup_delivery_rows(Estate(spark, tables_dir).staff_rows)


def cross_delivery_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each object resends across its deliveries."""
    e = Estate(spark, tables_dir)
    out = cu.cross_delivery_duplicates(e.landed_files, e.staff_rows)
    objects = dl.valid_deliveries(e.landed_files).where(F.col("format").isin("csv", "parquet")).select("object_name").distinct()
    zero = F.lit(0).cast("bigint")
    return objects.join(out, "object_name", "left").select(
        "object_name",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ["rows", "distinct_rows", "shared_rows", "max_deliveries"]],
    )


def approx_distinct_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct employees each object has ever sent."""
    e = Estate(spark, tables_dir)
    return cu.approx_distinct_employees(e.landed_files, e.staff_rows)


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, curated and removed per tabular delivery."""
    e = Estate(spark, tables_dir)
    return cu.reject_counts(e.landed_files, e.staff_rows)


def profile_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overview profile of each curated delivery, empty ones included, written as a table."""
    e = Estate(spark, tables_dir)
    curated = cu.curated_payload(e.landed_files, e.staff_rows)
    deliveries = dl.valid_deliveries(e.landed_files).where(F.col("format").isin("csv", "parquet"))
    return stored(pf.profile_overview(curated, deliveries), f"{new_run_dir(spark, 'profile')}/overview")


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per curated delivery and column statistics."""
    e = Estate(spark, tables_dir)
    return pf.profile_columns(cu.curated_payload(e.landed_files, e.staff_rows))


def profile_top_values(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Most frequent values of every staff column."""
    return pf.profile_top_values(Estate(spark, tables_dir).staff_rows, STAFF_PAYLOAD, k)


def profile_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of customer balances."""
    return pf.profile_histogram(Estate(spark, tables_dir).crm_customers, "balance", bins)


def profile_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation between declared delivery figures."""
    return pf.profile_correlations(
        Estate(spark, tables_dir).declared_deliveries, ["declared_count", "declared_balance", "declared_size"]
    )


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric profile of the estate's numeric figures."""
    e = Estate(spark, tables_dir)
    parts = [
        pf.profile_numeric(e.crm_customers, "crm_customers", "balance"),
        pf.profile_numeric(e.declared_deliveries, "declared_deliveries", "declared_count"),
        pf.profile_numeric(e.declared_deliveries, "declared_deliveries", "declared_balance"),
        pf.profile_numeric(e.declared_deliveries, "declared_deliveries", "declared_size"),
        pf.profile_numeric(e.landed_files, "landed_files", "size_bytes"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts of every staff column."""
    return pf.profile_columns_approx(Estate(spark, tables_dir).staff_rows, ["file_id", *STAFF_PAYLOAD])


def profile_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of salaries and customer balances."""
    e = Estate(spark, tables_dir)
    salaries = e.staff_rows.select(plain_decimal("salary", 18, 2).alias("v"))
    balances = e.crm_customers.select(F.col("balance").alias("v"))
    return pf.approx_quantiles(salaries, "v", "salary", QUANTILE_PROBABILITIES).unionByName(
        pf.approx_quantiles(balances, "v", "balance", QUANTILE_PROBABILITIES)
    )


def jsonl_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON delivery, records that drift from the declared schema."""
    e = Estate(spark, tables_dir)
    return rc.jsonl_schema_drift(e.landed_files, e.text_lines)


def staff_changes_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees who joined, departed or changed between successive deliveries, to spot truncated or stale extracts."""
    e = Estate(spark, tables_dir)
    return cu.staff_changes(e.landed_files, e.staff_rows)


def staff_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each employee's record over the curated deliveries of all formats."""
    e = Estate(spark, tables_dir)
    states = stored(hs.staff_states(e.landed_files, e.staff_rows, e.text_lines), f"{new_run_dir(spark, 'history')}/states")
    return hs.staff_versions(states, e.landed_files)
