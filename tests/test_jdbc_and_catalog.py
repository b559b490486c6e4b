"""JDBC reads, pushed-down incremental loads and exact table names, on a
small made-up table in an embedded database that lives in a scratch folder."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from quayside.sources import catalog

CUSTOMERS = (
    "customer_id bigint, title string, first_name string, middle_name string, last_name string, company_name string, "
    "sales_rep string, email string, phone string, balance decimal(18,2), modified_date timestamp_ntz, row_guid string"
)


def customer(i, modified, company="Acme  "):
    # Made-up customers; trailing spaces and nulls on purpose.
    return (i, None, f"F{i}", None, f"L{i}", company, "rep", None, None, Decimal("1.50"), modified, f"g{i}")


def test_sql_over_frames(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k bigint, v string")
    out = catalog.sql_over(spark, "SELECT DISTINCT k, v FROM {rows}", rows=df)
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "a"), (2, None)]
