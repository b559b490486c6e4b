"""Jobs and the reconciliation rules assigned to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Message stem of each reconciliation rule, by rule id 1 to 9, as the run log writes it.
RULE_NAMES = {
    1: "CountValidation",
    2: "BalanceAmountValidation",
    3: "ThresholdValidation",
    4: "FileNameValidation",
    5: "File Size Validation",
    6: "FileArrival_Validation",
    7: "Missing_FileCheck_Validation",
    8: "CountValidation Post File Processing",
    9: "BalanceAmountValidation",
}
RULE_IDS = sorted(RULE_NAMES)


def rule_name_column(rule_id_col: str = "rule_id"):
    """The message stem of a rule id as a column expression."""
    expr = F.lit(None).cast("string")
    for rid in reversed(RULE_IDS):
        expr = F.when(F.col(rule_id_col) == rid, F.lit(RULE_NAMES[rid])).otherwise(expr)
    return expr


def job_matches(etl_jobs: DataFrame, names: DataFrame) -> DataFrame:
    """Per requested ``job_name``: matching ids (exact text) and their number."""
    folded = etl_jobs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("match_count"), F.min("job_id").alias("any_id")
    )
    out = names.select("job_name").distinct().join(folded, "job_name", "left")
    n = F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint")
    return out.select(
        "job_name",
        F.when(n == 1, F.col("any_id")).alias("job_id"),
        F.when(n == 1, "Resolved").when(n == 0, "Unknown").otherwise("Ambiguous").alias("status"),
        n.alias("match_count"),
    )


def resolve_job(batch_requests: DataFrame, etl_jobs: DataFrame) -> DataFrame:
    """Resolve each requested job name to its id, or say why it cannot be."""
    return job_matches(etl_jobs, batch_requests)


def assigned_rules(etl_jobs: DataFrame, job_rules: DataFrame) -> DataFrame:
    """Every job's reconciliation rules, once per assignment row."""
    rules = job_rules.where(F.col("rule_id").isin(RULE_IDS))
    return etl_jobs.join(rules, "job_id").select(
        "job_id", "job_name", "rule_id", rule_name_column().alias("rule_name")
    )


def rule_assignments(etl_jobs: DataFrame, job_rules: DataFrame) -> DataFrame:
    """Per distinct job id and rule 1 to 9: how many times it is assigned."""
    rules = job_rules.where(F.col("rule_id").isin(RULE_IDS))
    ids = etl_jobs.select("job_id").distinct()
    return rules.join(ids, "job_id", "left_semi").groupBy("job_id", "rule_id").agg(
        F.count(F.lit(1)).alias("times")
    )


def resolved_job_rules(etl_jobs: DataFrame, job_rules: DataFrame, job_name: str) -> DataFrame:
    """Rules of the one job named exactly ``job_name``: (job_id, rule_id, times).

    Empty when the name matches no job or several.  At most nine rows, one
    per rule id, so the result may be broadcast."""
    matched = etl_jobs.where(F.col("job_name") == F.lit(job_name)).agg(
        F.count(F.lit(1)).alias("n"), F.min("job_id").alias("job_id")
    )
    job = matched.where(F.col("n") == 1).select("job_id")
    rules = job_rules.where(F.col("rule_id").isin(RULE_IDS)).join(job, "job_id")
    return rules.groupBy("job_id", "rule_id").agg(F.count(F.lit(1)).alias("times"))
