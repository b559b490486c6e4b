"""Names, formats and fixed schemas shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# Payload columns of a tabular (csv, parquet) staff delivery, in file order.
STAFF_PAYLOAD = [
    "employee_id",
    "full_name",
    "email",
    "dept_code",
    "hire_date",
    "salary",
    "manager_id",
    "notes",
]

# Formats the landing and curation jobs can read, exactly as written (lower case).
SUPPORTED_FORMATS = ["csv", "json", "xml", "parquet"]
TABULAR_FORMATS = ["csv", "parquet"]
LINE_FORMATS = ["json", "xml"]

# Top-level keys of a JSON-lines staff record, as declared.
JSON_RECORD_KEYS = [
    "employee_id",
    "name",
    "email",
    "dept",
    "hire_date",
    "salary",
    "address",
    "skills",
]

# Children of an <employee> element in an XML staff delivery.
XML_RECORD_FIELDS = ["employee_id", "name", "dept", "hire_date", "salary", "city"]
XML_ROW_TAG = "employee"

CUSTOMER_COLUMNS = [
    "customer_id",
    "title",
    "first_name",
    "middle_name",
    "last_name",
    "company_name",
    "sales_rep",
    "email",
    "phone",
    "balance",
    "modified_date",
    "row_guid",
]

HOUR_PARTITION_COLUMNS = ["year", "month", "day", "hour"]

RULE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("delivery", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("target_name", T.StringType()),
        T.StructField("source_value", T.StringType()),
        T.StructField("target_value", T.StringType()),
        T.StructField("source_value_type", T.StringType()),
        T.StructField("target_value_type", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("created_time", T.TimestampNTZType()),
        T.StructField("created_by", T.StringType()),
    ]
)

RUN_STATS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("job_run_id", T.StringType()),
        T.StructField("execution_run_id", T.StringType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("target_system", T.StringType()),
        T.StructField("target_path", T.StringType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("target_count", T.LongType()),
        T.StructField("reject_count", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("duration_seconds", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

ERROR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("error_id", T.StringType()),
        T.StructField("object_run_id", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("execution_run_id", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_code", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("created_time", T.TimestampNTZType()),
    ]
)
