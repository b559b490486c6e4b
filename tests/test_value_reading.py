"""Values that are easily misread, on made-up records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions.values import ddmmyy_to_date
from quayside.operators.deliveries import json_object_line, line_balance_text, line_measures, xml_element_fields


def column(spark, values, expression):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def test_a_date_with_a_line_break_is_no_date(spark):
    found = column(spark, ["17-06-03", "17-06-03\n", "31-02-03"], ddmmyy_to_date)
    assert [d is not None for d in found] == [True, False, False]


def test_a_json_line_holds_one_object(spark):
    lines = ['{"a":1}', ' {"a":{}} ', '{"a":1}{"a":2}', '{"a":5} x }', '{"a":1},{"a":2}', '{"a":']
    assert column(spark, lines, json_object_line) == [True, True, False, False, False, False]


def test_json_amounts_keep_their_digits(spark):
    lines = ['{"salary":12345678.90}', '{"salary":0.0001}', '{"salary":" 7.5 "}', '{"salary":1e5}', '{"salary":null}', "{}"]
    found = column(spark, lines, lambda v: line_balance_text(F.lit("json"), v, "salary"))
    assert [None if x is None else Decimal(x.strip()) for x in found] == [Decimal("12345678.90"), Decimal("0.0001"), Decimal("7.5"), None, None, None]


def test_xml_text_keeps_its_spaces(spark):
    found = column(spark, ["<employee><name>  Ann </name></employee>"], lambda v: xml_element_fields(v, ["name"])["name"])
    assert found == ["  Ann "]


def test_very_large_amounts_count(spark):
    lines = spark.createDataFrame([(1, '{"salary":1234567890123456789012345}'), (1, '{"salary":1}')], "file_id bigint, line string")
    listing = spark.createDataFrame([(1, "json")], "file_id bigint, format string")
    row = line_measures(lines, listing, with_distinct=False).first()
    assert (row["counted"], row["exact_total"]) == (2, Decimal("1234567890123456789012346"))
