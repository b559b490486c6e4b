"""The nine reconciliation rules, evaluated for every manifest row at once.

Each rule is a struct expression over one manifest row; ``inline`` turns the
nine structs into nine rule-log rows.  Jobs then pick their rules with an
equi-join on ``rule_id`` against at most nine assignment rows, so evaluating
a job never re-reads the data and a failing rule never stops the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.values import hhmmss, seconds_of_day, signed_day_offset, truncate_decimal
from quayside.operators.jobs import RULE_IDS, resolved_job_rules, rule_assignments, rule_name_column

# Rules that compare control tables alone; the others measure a delivery's records.
CONTROL_TABLE_RULES = {4, 5, 6, 7}

AUDIT_SOURCE = "AuditTable"
CONTRACT_TARGET = "FileMetaDataTable"

# Value types each rule logs, by rule id: (source_value_type, target_value_type).
RULE_VALUE_TYPES = {
    1: ("Source Count", "Target Count"),
    2: ("Source Balance Amount", "Target Balance Amount"),
    3: ("Source Threshold Value", "Target Object Count"),
    4: ("Object Name", "Object Name"),
    5: ("Source Object Size", "Target Object Size"),
    6: ("Source File Arrival Time", "Target File Arrival Time"),
    7: ("Source Object Arrival Time", "Target Expected Time"),
    8: ("Source Count", "Target Count"),
    9: ("Source Balance Amount", "Target Balance Amount"),
}

RULE_RESULT_COLUMNS = [
    "rule_id",
    "status",
    "source_value",
    "target_value",
    "source_value_type",
    "target_value_type",
    "source_name",
    "target_name",
    "reason",
]


def _text(c: Column) -> Column:
    return c.cast("string")


def _reason(needs_declaration: bool, needs_contract: bool, figures: list[Column]) -> Column:
    """First missing input: delivery, declaration, contract, then a figure."""
    r = F.when(F.col("file_id").isNull(), F.lit("NoDelivery"))
    if needs_declaration:
        r = r.when(~F.col("declared_match"), F.lit("NoDeclaration"))
    if needs_contract:
        r = r.when(~F.col("contract_match"), F.lit("NoContract"))
    if figures:
        missing = figures[0].isNull()
        for f in figures[1:]:
            missing = missing | f.isNull()
        r = r.when(missing, F.lit("NullValue"))
    return r


def _result(
    rule_id: int,
    reason: Column,
    passed: Column,
    source_value: Column,
    target_value: Column,
    target_name: str,
    pass_label: str = "Passed",
    fail_label: str = "Failed",
) -> Column:
    status = (
        F.when(reason.isNotNull(), F.lit("Failed"))
        .when(passed, F.lit(pass_label))
        .otherwise(F.lit(fail_label))
    )
    src_type, tgt_type = RULE_VALUE_TYPES[rule_id]
    return F.struct(
        F.lit(rule_id).alias("rule_id"),
        status.alias("status"),
        source_value.alias("source_value"),
        target_value.alias("target_value"),
        F.lit(src_type).alias("source_value_type"),
        F.lit(tgt_type).alias("target_value_type"),
        F.lit(AUDIT_SOURCE).alias("source_name"),
        F.lit(target_name).alias("target_name"),
        reason.alias("reason"),
    )


def _decimal_text(c: Column, scale: int) -> Column:
    return truncate_decimal(c, scale).cast(f"decimal(38,{scale})").cast("string")


def rule_structs(scale: int = 0, lake_label: str = "ADLS") -> list[Column]:
    """The nine rule results of one manifest row, as structs in rule order.

    Expects the manifest columns plus ``declared_name`` (true when some
    declaration carries the row's object name)."""
    c = F.col
    declared_count, records = c("declared_count"), c("records")
    distinct_records = c("distinct_records")
    min_rows, max_rows = c("min_rows"), c("max_rows")

    # Rule 1: declared count equals the records read.
    r1_reason = _reason(True, False, [declared_count, records])
    r1 = _result(1, r1_reason, declared_count == records, _text(declared_count), _text(records), lake_label)

    # Rule 2: declared balance equals the delivery total, both truncated.
    declared_trunc = truncate_decimal(c("declared_balance"), scale)
    actual_trunc = truncate_decimal(c("exact_total"), scale)
    r2_reason = _reason(True, True, [c("declared_balance"), c("exact_total")])
    r2 = _result(
        2, r2_reason, declared_trunc == actual_trunc,
        _decimal_text(c("declared_balance"), scale), _decimal_text(c("exact_total"), scale), lake_label,
    )

    # Rule 3: records within the contract's row-count bounds.
    r3_reason = _reason(False, True, [min_rows, max_rows, records])
    r3 = _result(
        3, r3_reason, (records >= min_rows) & (records <= max_rows),
        F.concat(F.lit("MinValue = "), _text(min_rows), F.lit(" and MaxValue = "), _text(max_rows)),
        _text(records), CONTRACT_TARGET,
    )

    # Rule 4: the logical object name appears in some declaration.
    found = F.coalesce(c("declared_name"), F.lit(False))
    r4_reason = F.when(~found, F.lit("NoDeclaration"))
    r4 = _result(
        4, r4_reason, found, c("object_name"), F.when(found, c("object_name")), CONTRACT_TARGET,
    )

    # Rule 5: declared size equals the contract's expected size.
    r5_reason = _reason(True, True, [c("declared_size"), c("expected_size")])
    r5 = _result(
        5, r5_reason, c("declared_size") == c("expected_size"),
        _text(c("declared_size")), _text(c("expected_size")), CONTRACT_TARGET,
    )

    # Rules 6 and 7 compare times of day, in whole seconds, across midnight.
    arrival_s = seconds_of_day(c("arrival_time"))
    expected_s = seconds_of_day(c("expected_time"))
    buffer_s = c("buffer_minutes") * 60
    offset = signed_day_offset(arrival_s, expected_s)
    arrival_txt, expected_txt = hhmmss(arrival_s), hhmmss(expected_s)
    lo_txt, hi_txt = hhmmss(expected_s - buffer_s), hhmmss(expected_s + buffer_s)
    time_figures = [c("arrival_time"), c("expected_time"), c("buffer_minutes")]

    # Rule 6: on time when within the buffer before the expected time.
    r6_reason = _reason(True, True, time_figures)
    r6 = _result(
        6, r6_reason, (offset >= -buffer_s) & (offset <= 0),
        arrival_txt, F.concat(lo_txt, F.lit(" between "), expected_txt), lake_label,
        pass_label="On Time", fail_label="Delay",
    )

    # Rule 7: arrived strictly within the buffer either side of the expected time.
    r7_reason = _reason(True, True, time_figures)
    r7 = _result(
        7, r7_reason, (offset > -buffer_s) & (offset < buffer_s),
        arrival_txt,
        F.concat(arrival_txt, F.lit(" present in between "), lo_txt, F.lit(", "), hi_txt),
        lake_label,
    )

    # Rule 8: declared count equals the records written, repeats removed.
    r8_reason = _reason(True, False, [declared_count, distinct_records])
    r8 = _result(
        8, r8_reason, declared_count == distinct_records,
        _text(declared_count), _text(distinct_records), lake_label,
    )

    # Rule 9: declared balance equals the total of the records written.
    written_trunc = truncate_decimal(c("written_total"), scale)
    r9_reason = _reason(True, True, [c("declared_balance"), c("written_total")])
    r9 = _result(
        9, r9_reason, declared_trunc == written_trunc,
        _decimal_text(c("declared_balance"), scale), _decimal_text(c("written_total"), scale), lake_label,
    )
    return [r1, r2, r3, r4, r5, r6, r7, r8, r9]


def with_declared_names(manifest: DataFrame, declared: DataFrame) -> DataFrame:
    """Flag manifest rows whose object name some declaration carries."""
    names = declared.select("object_name").distinct().withColumn("declared_name", F.lit(True))
    return manifest.join(names, "object_name", "left")


def rule_results(
    manifest: DataFrame,
    declared: DataFrame,
    scale: int = 0,
    lake_label: str = "ADLS",
    rule_ids: list[int] | None = None,
) -> DataFrame:
    """One row per manifest row and rule: status, compared values and reason."""
    m = with_declared_names(manifest, declared)
    structs = rule_structs(scale, lake_label)
    wanted = rule_ids or RULE_IDS
    chosen = [structs[i - 1] for i in wanted]
    keys = ["object_name", "file_id", "file_name", "stamp"]
    return m.select(*keys, F.inline(F.array(*chosen)))


# What the report of a single rule shows of its results.
SINGLE_RULE_COLUMNS = ["object_name", "file_id", "status", "source_value", "target_value", "reason"]


def reconcile(manifest: DataFrame, declared: DataFrame, scale: int = 0) -> DataFrame:
    """Rules 1 to 3 side by side for every manifest row."""
    m = with_declared_names(manifest, declared)
    s = rule_structs(scale)
    out = m.select(
        "object_name",
        "file_id",
        s[0]["status"].alias("count_status"),
        s[1]["status"].alias("balance_status"),
        s[2]["status"].alias("threshold_status"),
    )
    passed = (
        (F.col("count_status") == "Passed")
        & (F.col("balance_status") == "Passed")
        & (F.col("threshold_status") == "Passed")
    )
    return out.withColumn("passed_all", passed)


def _repeat(assign: DataFrame) -> Column:
    return F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))


def job_rule_log(
    results: DataFrame,
    etl_jobs: DataFrame,
    job_rules: DataFrame,
    job_name: str,
    created_time: Column | None = None,
    created_by: str | None = None,
) -> DataFrame:
    """Rule-log rows of one job: each result row once per assignment of its rule.

    ``results`` comes from :func:`rule_results`.  The job's assignments fold
    to at most nine rows (one per rule id), a proven bound for broadcasting."""
    assign = resolved_job_rules(etl_jobs, job_rules, job_name)
    joined = results.join(F.broadcast(assign), "rule_id")
    out = joined.select(
        "job_id",
        "rule_id",
        "object_name",
        F.col("file_name").alias("delivery"),
        "file_id",
        "stamp",
        "status",
        "source_name",
        "target_name",
        "source_value",
        "target_value",
        "source_value_type",
        "target_value_type",
        "reason",
        _repeat(assign).alias("_copy"),
    ).drop("_copy")
    if created_time is not None:
        out = out.withColumn("created_time", created_time)
    if created_by is not None:
        out = out.withColumn("created_by", F.lit(created_by))
    return out


VALIDATION_COLUMNS = [
    "job_id",
    "rule_id",
    "object_name",
    "delivery",
    "status",
    "source_name",
    "target_name",
    "source_value",
    "target_value",
    "source_value_type",
    "target_value_type",
    "reason",
]


def rule_summary(job_log: DataFrame) -> DataFrame:
    """One message line per object and delivery, rules in ascending id order."""
    suffix = F.when((F.col("status") == "Passed") | (F.col("rule_id") == 6), F.lit(" passed")).otherwise(
        F.lit(" Failed")
    )
    msgs = job_log.select(
        "object_name",
        "delivery",
        "rule_id",
        "status",
        F.concat(rule_name_column(), suffix).alias("message"),
    )
    folded = msgs.groupBy("object_name", "delivery").agg(
        F.array_sort(F.collect_list(F.struct("rule_id", "message"))).alias("m"),
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("status") == "Failed").alias("failed_rules"),
    )
    return folded.select(
        "object_name",
        "delivery",
        F.array_join(F.transform("m", lambda x: x["message"]), " | ").alias("summary"),
        "rules",
        "failed_rules",
    )


def daily_job_scorecard(results: DataFrame, etl_jobs: DataFrame, job_rules: DataFrame) -> DataFrame:
    """Checks passed and failed per job, stamp date and rule.

    Rule results are counted per (stamp date, rule) first and only then meet
    the job assignments, so the data is never multiplied by the job count."""
    dated = results.where(F.col("file_id").isNotNull()).withColumn("stamp_date", F.to_date("stamp"))
    ok = F.col("status").isin("Passed", "On Time")
    per_day = dated.groupBy("stamp_date", "rule_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("ok")
    )
    assign = rule_assignments(etl_jobs, job_rules)
    joined = per_day.join(assign, "rule_id")
    return joined.select(
        "job_id",
        "stamp_date",
        "rule_id",
        (F.col("n") * F.col("times")).alias("checks"),
        (F.col("ok") * F.col("times")).alias("passed"),
        ((F.col("n") - F.col("ok")) * F.col("times")).alias("failed"),
    )


def rule_failure_reasons(results: DataFrame, etl_jobs: DataFrame, job_rules: DataFrame) -> DataFrame:
    """Per job, rule and cause: how many checks failed, the cause being the
    missing input (NoDelivery, NoDeclaration, NoContract, NullValue) or
    Mismatch when the figures were there but disagreed.

    Failures are counted per (rule, cause) first and then meet the job
    assignments, so the data is never multiplied by the job count."""
    failed = results.where(F.col("status") == "Failed").withColumn(
        "cause", F.coalesce(F.col("reason"), F.lit("Mismatch"))
    )
    per_cause = failed.groupBy("rule_id", "cause").agg(F.count(F.lit(1)).alias("n"))
    assign = rule_assignments(etl_jobs, job_rules)
    return per_cause.join(assign, "rule_id").select(
        "job_id", "rule_id", "cause", (F.col("n") * F.col("times")).alias("failures")
    )
