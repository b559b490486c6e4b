"""Readers for delivery files and lake zones.

A share (or raw zone) keeps each delivery's content in a folder of its own,
``<root>/file_id=<id>/``, so one scan per format reads every delivery at once
and tags each row with its delivery through partition discovery, with no
per-file driver loop.  Line-oriented formats (json, xml) are read line by
line with exact line numbers, so malformed records stay on their own line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.schemas import STAFF_PAYLOAD
from quayside.session import load_folders

# CSV dialect of staff deliveries: header line, RFC 4180 quoting, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def staff_text_schema(key: str = "file_id") -> T.StructType:
    """Every staff payload column as text, plus the delivery key."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in STAFF_PAYLOAD] + [T.StructField(key, T.LongType())]
    )


def read_csv_deliveries(spark: SparkSession, root: str, skip_faulty: bool = False) -> DataFrame:
    """All CSV deliveries under ``root`` in one scan, every column as text.

    The header of each file is checked against the declared columns
    (``enforceSchema=false``), so a reordered or renamed header fails the
    read instead of silently shifting values.  Empty fields read as null.
    With ``skip_faulty`` a file that fails gives no rows instead."""
    reader = spark.read.schema(staff_text_schema()).options(**CSV_OPTIONS).option("enforceSchema", "false")
    df = load_folders(spark, reader.option("ignoreCorruptFiles", skip_faulty).format("csv"), root)
    return df.select("file_id", *STAFF_PAYLOAD)


def read_parquet_deliveries(spark: SparkSession, root: str, skip_faulty: bool = False) -> DataFrame:
    """All Parquet deliveries under ``root`` in one scan.  With
    ``skip_faulty`` a file that cannot be read gives no rows."""
    reader = spark.read.schema(staff_text_schema()).option("ignoreCorruptFiles", skip_faulty)
    return load_folders(spark, reader.format("parquet"), root).select("file_id", *STAFF_PAYLOAD)


# A file without rows is a header or footer; no longer one is looked into.
LONGEST_EMPTY_FILE = 1 << 20


def _all(rows: DataFrame) -> DataFrame:
    return rows


def probe_deliveries(
    spark: SparkSession,
    root: str,
    fmt: str,
    listed: Callable[[DataFrame], DataFrame] = _all,
    amount: Column | None = None,
) -> DataFrame:
    """Try every file of a tabular format on its own: ``file_id``, ``records``
    and ``faulty``, true when one of the delivery's files has another header
    than declared or is no ``fmt`` file.  ``listed`` narrows rows down to the
    deliveries in question.  With ``amount`` there are also ``counted`` and
    ``exact_total``, the number and sum of the amounts that are not null.

    Without it no column is decoded, so Parquet files are read by their footers alone.
    Files that give no rows are told apart by what they hold: an empty one is
    a matching header, a complete Parquet file or nothing at all."""
    read = read_csv_deliveries if fmt == "csv" else read_parquet_deliveries
    path = F.col("_metadata.file_path").alias("path")
    amounts = [] if amount is None else [F.count("_amount").alias("counted"), F.sum("_amount").alias("exact_total")]
    told = [] if amount is None else [amount.alias("_amount")]
    rows = listed(read(spark, root, skip_faulty=True)).select("file_id", path, *told).groupBy("file_id", "path").agg(
        F.count("*").alias("records"), *amounts
    )
    files = listed(load_folders(spark, spark.read.format("binaryFile"), root))
    content = F.col("content").cast("string")
    if fmt == "csv":
        header = ",".join(STAFF_PAYLOAD).lower()

        def plain(text: Column) -> Column:
            return F.lower(F.regexp_replace(text, "[\\uFEFF\"\\r\\n]", ""))

        # The start of a file with rows tells it apart, so that only files without rows are looked through.
        starts = F.lit(header).startswith(plain(F.substring(content, 1, 2 * len(header))))
        empty = F.when(starts, plain(content).isin("", header)).otherwise(False)
    else:
        empty = (F.col("length") == 0) | (content.startswith("PAR1") & content.endswith("PAR1"))
    harmless = files.where(F.col("length") <= LONGEST_EMPTY_FILE).where(empty).select("path", F.lit(True).alias("_harmless"))
    told = files.select("file_id", "path").join(rows.drop("file_id"), "path", "left").join(harmless, "path", "left")
    sums = [F.sum(c).alias(c) for c in rows.columns if c not in ("file_id", "path", "records")]
    return told.groupBy("file_id").agg(
        F.sum(F.coalesce("records", F.lit(0))).alias("records"),
        *sums,
        F.bool_or(F.col("records").isNull() & F.col("_harmless").isNull()).alias("faulty"),
    )


def scan_lines(spark: SparkSession, root: str, listed: Callable[[DataFrame], DataFrame] = _all) -> DataFrame:
    """Lines of every line-oriented delivery under ``root`` as they come:
    (file_id, line, _path, _block, _seq).  A file's lines are in the order of
    ``_block``, the start of their split, and ``_seq``."""
    reader = spark.read.format("text").schema("value string, file_id bigint")
    return listed(load_folders(spark, reader, root)).select(
        "file_id",
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )


def read_delivery_lines(
    spark: SparkSession, root: str, listed: Callable[[DataFrame], DataFrame] = _all
) -> DataFrame:
    """Numbered lines of every line-oriented delivery under ``root``:
    (file_id, line_no, line), line numbers from 1.

    Files are read with the splittable line reader, so a large delivery is
    spread over many tasks.  Within one split, rows keep file order and
    ``monotonically_increasing_id`` is consecutive, so a line's number is its
    offset from the split's first id plus the lines of the file's earlier
    splits.  Only one small row per split is aggregated and sent to all tasks,
    no more than the list of files that the scan has anyway; the lines
    themselves are never shuffled."""
    rows = scan_lines(spark, root, listed)
    blocks = rows.groupBy("_path", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return rows.join(F.broadcast(offsets), ["_path", "_block"]).select(
        "file_id",
        (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned zone with a supplied schema, so partition values
    such as ``month=03`` stay the zero-padded text that was written."""
    return load_folders(spark, spark.read.format(fmt).schema(schema).option("basePath", root), root)
