"""Column helpers on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions import ddmmyy_to_date, delivery_name_parts, plain_decimal, truncate_decimal


def test_delivery_names(spark):
    names = [
        "employees_20221216T120501.csv",
        "hr_staff_20221216T120501.json",
        "employees.csv",
        "employees_20221316T120000.csv",
        "employees_20221216T120000.csv ",
        "Staff_20221216T120000.CSV",
        "x_20230229T000000.xml",
        "_20221216T120000.csv",
    ]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    parts = delivery_name_parts("file_name")
    rows = {r["file_name"]: r for r in df.select("file_name", *[v.alias(k) for k, v in parts.items()]).collect()}
    a = rows["employees_20221216T120501.csv"]
    assert (a.valid, a.source, a.object_name, a.partition_path) == (True, "employees", "employees.csv", "2022/12/16/12")
    assert a.stamp == dt.datetime(2022, 12, 16, 12, 5, 1)
    assert rows["hr_staff_20221216T120501.json"].source == "hr_staff"
    for bad in ["employees.csv", "employees_20221316T120000.csv", "employees_20221216T120000.csv ",
                "x_20230229T000000.xml", "_20221216T120000.csv"]:
        assert rows[bad].valid is False and rows[bad].source is None, bad
    upper = rows["Staff_20221216T120000.CSV"]
    assert upper.valid and upper.ext == "CSV" and upper.object_name == "Staff.CSV"


def test_hire_dates(spark):
    values = ["17-06-03", "17-06-87", "31-02-03", "1-6-03", "17-JUN-03", "17-06-2003", "", None, "00-00-00", "2003-06-17"]
    df = spark.createDataFrame([(v,) for v in values], "hire_date string")
    out = df.select(
        "hire_date",
        F.date_format(ddmmyy_to_date("hire_date"), "MM-dd-yyyy").alias("d"),
        F.date_format(ddmmyy_to_date("hire_date", 1950), "MM-dd-yyyy").alias("p"),
    ).collect()
    got = {r["hire_date"]: (r["d"], r["p"]) for r in out}
    assert got["17-06-03"] == ("06-17-2003", "06-17-2003")
    assert got["17-06-87"] == ("06-17-2087", "06-17-1987")
    for bad in ["31-02-03", "1-6-03", "17-JUN-03", "17-06-2003", "", None, "00-00-00", "2003-06-17"]:
        assert got[bad] == (None, None), bad
    assert len(out) == len(values)


def test_plain_decimal_total_truncates_toward_zero(spark):
    # Made-up amounts: a number, text that is no number, a negative number.
    df = spark.createDataFrame([("1.5",), ("z",), ("-4.2",), (" 7 ",), ("52,340.50",), ("N/A",), (None,)], "v string")
    total = df.select(F.sum(plain_decimal("v")).alias("t")).first()["t"]
    assert total == Decimal("4.3")
    neg = spark.createDataFrame([("1.5",), ("z",), ("-4.2",)], "v string")
    row = neg.select(truncate_decimal(F.sum(plain_decimal("v")), 0).cast("bigint").alias("b")).first()
    assert row["b"] == -2
