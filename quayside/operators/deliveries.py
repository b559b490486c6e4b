"""Delivery listing, names and measures.

A landed file is one row of the share listing.  Its name carries the source,
stamp and format; its records live in ``staff_rows`` (tabular csv and
parquet deliveries, one row per record) or ``text_lines`` (json and xml
deliveries, one row per physical line).  Every measure the rules compare is
computed here for all deliveries at once: one shuffle over the records, keyed
by delivery *and* record content, yields raw counts, distinct counts, balance
totals and the totals after de-duplication together, and is immune to a
delivery that holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import delivery_name_parts
from quayside.functions.values import plain_decimal, strip_outer_space
from quayside.schemas import (
    LINE_FORMATS,
    STAFF_PAYLOAD,
    SUPPORTED_FORMATS,
    TABULAR_FORMATS,
    XML_ROW_TAG,
)

NAME_COLUMNS = ["valid", "source", "stamp", "ext", "object_name", "partition_path"]

# Balance values are summed exactly as decimals with this many decimals.
BALANCE_TYPE = "decimal(28,6)"


def distinct_files(landed_files: DataFrame) -> DataFrame:
    """One row per ``file_id``; repeated listing rows of a file are copies."""
    return landed_files.dropDuplicates(["file_id"])


#: Runs over up to so many deliveries name them in their scans, which then open no other folder.
FEW_DELIVERIES = 1000


def only_listed(deliveries: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A filter for rows with a ``file_id``: those of ``deliveries`` if they are
    few, else all, which a later join narrows down."""
    found = deliveries.select("file_id").distinct().limit(FEW_DELIVERIES + 1).collect()
    ids = [r["file_id"] for r in found]
    return lambda rows: rows.where(F.col("file_id").isin(ids)) if len(ids) <= FEW_DELIVERIES else rows


def parse_delivery_names(landed_files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split each landed file name into source, stamp, extension, logical
    object name and hour partition; ``valid`` flags names that parse."""
    parts = delivery_name_parts("file_name")
    extra = [c for c in (keep or []) if c not in ("file_id", "file_name")]
    return distinct_files(landed_files).select(
        "file_id", "file_name", *extra, *[parts[k].alias(k) for k in NAME_COLUMNS]
    )


def with_format(names: DataFrame) -> DataFrame:
    """Add ``format``: the extension when it is exactly a supported one."""
    return names.withColumn(
        "format", F.when(F.col("valid") & F.col("ext").isin(SUPPORTED_FORMATS), F.col("ext"))
    )


def valid_deliveries(landed_files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Validly named deliveries with their ``format`` (null when unsupported)."""
    return with_format(parse_delivery_names(landed_files, keep)).where("valid")


def supported_deliveries(landed_files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Validly named deliveries whose format a reader exists for."""
    return valid_deliveries(landed_files, keep).where(F.col("format").isNotNull())


def json_object_keys(line: Column) -> Column:
    """The keys of a line that is one complete JSON object, else null.

    Keys may repeat: the last value of a key counts."""
    # As an array, a line with anything after its object either fails to parse or has a second element.
    listed = F.from_json(
        F.concat(F.lit("["), line, F.lit("]")),
        "array<map<string, string>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    stripped = strip_outer_space(line)
    alone = stripped.startswith("{") & stripped.endswith("}") & (F.size(listed) == 1)
    return F.when(alone, F.map_keys(F.get(listed, F.lit(0))))


def json_object_line(line: Column) -> Column:
    """True when the line is one complete JSON object."""
    return json_object_keys(line).isNotNull()


def xml_element_fields(line: Column, fields: list[str]) -> Column:
    """Parse one ``<employee>`` element on a line; malformed elements give a
    struct whose ``_corrupt_record`` holds the line."""
    schema = ", ".join([f"`{f}` string" for f in fields] + ["_corrupt_record string"])
    return F.from_xml(
        line,
        schema,
        {"mode": "PERMISSIVE", "rowTag": XML_ROW_TAG, "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"},
    )


def json_value_text(line: Column, field: str) -> Column:
    """A field of a JSON object as text, with all digits as written; a number
    in exponent form gives null."""
    parsed = F.try_parse_json(line)
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))
    return F.when(kind != "DOUBLE", F.try_variant_get(parsed, f"$.{field}", "string"))


def is_line_record(fmt: Column, line: Column) -> Column:
    """Which physical lines are records: non-empty json lines (malformed ones
    included) and xml lines opening an employee element."""
    return (
        F.when(fmt == "json", line != "")
        .when(fmt == "xml", line.startswith(f"<{XML_ROW_TAG}>"))
        .otherwise(F.lit(False))
    )


def line_balance_text(fmt: Column, line: Column, balance_column: str) -> Column:
    """The balance value of a json or xml record as text: a JSON number as
    written or a string's content, an XML element's unescaped text.  Records
    that are not complete objects or elements give null."""
    xml = xml_element_fields(line, [balance_column])
    return (
        F.when(
            (fmt == "json") & json_object_line(line),
            json_value_text(line, balance_column),
        )
        .when(
            (fmt == "xml") & xml["_corrupt_record"].isNull(),
            xml[balance_column],
        )
    )


def distinct_records(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns`` with their number of ``copies``,
    for records that are mostly distinct.

    The whole record is one grouping key, so it is always hashed whole, also
    where a join has already partitioned the rows by ``file_id``: a delivery
    holding a large share of all rows spreads over all tasks.  Rows are spread
    before they are grouped.  Grouped where they are read, nearly every row of
    a large input split would be held in memory, and few would be saved."""
    # The key is named as Spark names grouping expressions in its plans.
    key = "_groupingexpression"
    spread = rows.select(F.struct(*columns).alias(key)).repartition(key)
    return spread.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).select(f"{key}.*", "copies")


def record_digest(columns: list[str]) -> Column:
    """The SHA-256 digest of a record's text ``columns``, to tell records apart
    where their values are not needed: 32 bytes, however long they are.

    Each value is hashed with its length, so values never run into each other,
    and a null differs from an empty text."""
    told = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*told), 256))


def counted_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """As :func:`distinct_records`, for values that repeat often: copies are
    counted where they are read, so a frequent value is never sent as often
    as it occurs."""
    grouped = rows.groupBy(F.struct(*columns).alias("record")).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.select("record.*", "copies")


def _measure_groups(grouped: DataFrame, value: Column, keys: list[str]) -> DataFrame:
    """Fold (keys, record, copies) groups into measures per ``keys``."""
    v, copies = F.col("_value"), F.col("copies")
    # A column of its own is read once for each record, however many measures use it.
    return grouped.withColumn("_value", value).groupBy(*keys).agg(
        F.sum(copies).alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.when(v.isNotNull(), copies).otherwise(0)).alias("counted"),
        F.sum(v * copies.cast("decimal(20,0)")).alias("exact_total"),
        F.count(v).alias("distinct_counted"),
        F.sum(v).alias("written_total"),
    )


def _plain_measures(rows: DataFrame, value: Column, keys: list[str]) -> DataFrame:
    """Counts and totals per ``keys`` without de-duplication: one partial
    aggregate per task, so only one small row per delivery is shuffled.  The
    keys are grouped as one, which a join by ``file_id`` has not partitioned
    the rows by, so a large delivery is always counted by many tasks."""
    counted = rows.withColumn("_value", value).groupBy(F.struct(*keys).alias("key")).agg(
        F.count(F.lit(1)).alias("records"),
        F.lit(None).cast("bigint").alias("distinct_records"),
        F.count("_value").alias("counted"),
        F.sum("_value").alias("exact_total"),
        F.lit(None).cast("bigint").alias("distinct_counted"),
        F.lit(None).cast("decimal(38,6)").alias("written_total"),
    )
    return counted.select("key.*", *[c for c in counted.columns if c != "key"])


def staff_measures(staff_rows: DataFrame, balance_column: str = "salary", with_distinct: bool = True) -> DataFrame:
    """Per tabular delivery: records and balance totals, and with
    ``with_distinct`` also distinct records and the totals over them."""
    value = plain_decimal(balance_column, 38, 6)
    if not with_distinct:
        return _plain_measures(staff_rows, value, ["file_id"])
    told = staff_rows.select("file_id", record_digest(STAFF_PAYLOAD).alias("record"), value.alias("amount"))
    return _measure_groups(distinct_records(told, told.columns), F.col("amount"), ["file_id"])


def line_measures(
    text_lines: DataFrame, line_deliveries: DataFrame, balance_column: str = "salary", with_distinct: bool = True
) -> DataFrame:
    """Per json or xml delivery: records, totals and, with ``with_distinct``,
    distinct record lines and the totals over them.

    ``line_deliveries`` holds ``file_id`` and ``format`` of the deliveries
    whose lines count.  Lines are measured before they meet it, apart by
    whether they open an XML element, so only small rows are joined."""
    keys = ["file_id", "element"]
    lines = text_lines.where(F.col("line") != "").select(
        "file_id", is_line_record(F.lit("xml"), F.col("line")).alias("element"), "line"
    )
    like = F.when(F.col("element"), "xml").otherwise("json")
    records = distinct_records(lines, [*keys, "line"]) if with_distinct else lines
    # Lines are parsed once, in a step before their amounts are read.
    parsed = records.withColumn("_text", line_balance_text(like, F.col("line"), balance_column))
    measured = (_measure_groups if with_distinct else _plain_measures)(parsed, plain_decimal("_text", 38, 6), keys)
    # A json delivery counts a stray element as a malformed record; an xml delivery counts elements alone.
    is_json = F.col("format") == "json"
    found = measured.join(line_deliveries.select("file_id", "format"), "file_id").where(is_json | F.col("element"))
    readable = ~(is_json & F.col("element"))
    return found.groupBy("file_id").agg(
        *[F.sum(c).alias(c) for c in ("records", "distinct_records")],
        *[
            F.sum(F.when(readable, F.col(c))).alias(c)
            for c in ("counted", "exact_total", "distinct_counted", "written_total")
        ],
    )


def line_counts(text_lines: DataFrame, line_deliveries: DataFrame) -> DataFrame:
    """Per json or xml delivery: ``records``, malformed ones included.

    Lines are counted before they meet ``line_deliveries`` (``file_id``,
    ``format``), apart by whether they open an XML element."""
    element = is_line_record(F.lit("xml"), F.col("line")).alias("element")
    counts = text_lines.where(F.col("line") != "").groupBy("file_id", element).agg(F.count("*").alias("n"))
    found = counts.join(line_deliveries.select("file_id", "format"), "file_id")
    return found.where((F.col("format") == "json") | F.col("element")).groupBy("file_id").agg(F.sum("n").alias("records"))


def delivery_measures(
    landed_files: DataFrame,
    staff_rows: DataFrame,
    text_lines: DataFrame,
    balance_column: str = "salary",
    keep: list[str] | None = None,
    with_distinct: bool = True,
) -> DataFrame:
    """Every valid, supported delivery with its measures; empty deliveries get 0.

    Without ``with_distinct`` the measures over distinct records (needed by
    the post-write rules and distinct counts only) are null, and the records
    are aggregated per delivery directly instead of per delivery and record.

    Columns: file_id, file_name, object_name, format, source, stamp,
    partition_path, records, distinct_records, counted, exact_total (not
    rounded), balance (truncated whole units), written_counted, written_total,
    written_balance.  Amounts may have 32 digits before the point; a longer
    one is skipped, and digits after the sixth decimal are rounded."""
    deliveries = supported_deliveries(landed_files, keep)
    ids = deliveries.select("file_id", "format")
    # Records are measured before they meet the listing, so only one small row per delivery is joined.
    tabular = staff_measures(staff_rows, balance_column, with_distinct).join(
        ids.where(F.col("format").isin(TABULAR_FORMATS)), "file_id", "left_semi"
    )
    lines = line_measures(text_lines, ids.where(F.col("format").isin(LINE_FORMATS)), balance_column, with_distinct)
    return with_measures(deliveries, tabular.unionByName(lines), with_distinct)


def with_measures(deliveries: DataFrame, measures: DataFrame, with_distinct: bool = True) -> DataFrame:
    """``deliveries`` with what was measured of each, as :func:`delivery_measures`
    returns it.  Without ``with_distinct``, ``measures`` needs ``records``,
    ``counted`` and ``exact_total`` only."""
    zero = F.lit(0).cast("bigint")
    total0 = F.lit(0).cast("decimal(38,6)")
    if with_distinct:
        distinct = [F.coalesce("distinct_records", zero), F.coalesce("distinct_counted", zero), F.coalesce("written_total", total0)]
    else:
        distinct = [F.lit(None).cast(kind) for kind in ("bigint", "bigint", "decimal(38,6)")]
    return deliveries.join(measures, "file_id", "left").select(
        *deliveries.columns,
        F.coalesce("records", zero).alias("records"),
        distinct[0].alias("distinct_records"),
        F.coalesce("counted", zero).alias("counted"),
        F.coalesce("exact_total", total0).cast("decimal(38,6)").alias("exact_total"),
        distinct[1].alias("written_counted"),
        distinct[2].cast("decimal(38,6)").alias("written_total"),
        # Whole units are cut from the unrounded totals: 99.999 is 99.
        F.coalesce("exact_total", total0).cast("bigint").alias("balance"),
        distinct[2].cast("bigint").alias("written_balance"),
    )


def delivery_row_counts(landed_files: DataFrame, staff_rows: DataFrame, text_lines: DataFrame) -> DataFrame:
    """Records and distinct records of every valid, supported delivery."""
    return delivery_measures(landed_files, staff_rows, text_lines).select(
        "file_id", "object_name", "format", "records", "distinct_records"
    )


def delivery_balance_totals(
    landed_files: DataFrame,
    staff_rows: DataFrame,
    text_lines: DataFrame,
    balance_column: str = "salary",
) -> DataFrame:
    """Exact and truncated balance totals of every valid, supported delivery."""
    return delivery_measures(landed_files, staff_rows, text_lines, balance_column, with_distinct=False).select(
        "file_id", "counted", F.col("exact_total").cast("decimal(38,2)").alias("exact_total"), "balance"
    )


def tabular_staff_rows(landed_files: DataFrame, staff_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Staff rows of valid csv and parquet deliveries, with delivery columns."""
    deliveries = valid_deliveries(landed_files, keep).where(F.col("format").isin(TABULAR_FORMATS))
    cols = ["file_id", "file_name", "object_name", "source", "stamp", "partition_path", *(keep or [])]
    return staff_rows.join(deliveries.select(*dict.fromkeys(cols)), "file_id")


def record_lines(lines: DataFrame, fmt: str) -> DataFrame:
    """The lines of one line-oriented format that are records."""
    return lines.where(is_line_record(F.lit(fmt), F.col("line")))
