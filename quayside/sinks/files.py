"""Writers for hour-partitioned zones and per-delivery outputs.

Rows are put in order of the partition columns before they are written, so
that each task writes neighbouring folders.  What such a write takes is mostly
the making of folders and files: tasks that all write to the same hours make
each hour's folder once each, and the commit then merges them one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from quayside.session import path_exists


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def replacing(df: DataFrame, path: str) -> DataFrameWriter:
    """A writer that overwrites only the partitions of ``path`` that ``df`` has.

    Spark's driver swaps such partitions one after the other.  Where there is
    nothing to replace yet, whole branches of new folders are put in place instead."""
    if path_exists(df.sparkSession, path):
        return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return df.write.mode("append")


def in_folder_order(df: DataFrame, partition_by: list[str], *within: Column | str) -> DataFrame:
    """``df`` spread over tasks by ranges of ``partition_by``, then ``within``.

    A folder's rows may go to several tasks where ``within`` tells them apart.
    The number of tasks is fixed: merged by their bytes, as Spark would do it,
    thousands of small files could end up in one task."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *partition_by, *within)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    fmt: str = "parquet",
    mode: str = "append",
    options: dict | None = None,
) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``.

    ``mode='replace'`` overwrites only the partitions present in ``df``
    (dynamic partition overwrite), leaving every other partition untouched;
    ``'append'`` adds files; any other Spark save mode is passed through."""
    # By their content, the rows of a large delivery spread over many tasks.
    content = [c for c in df.columns if c not in partition_by]
    spread = in_folder_order(df, partition_by, F.xxhash64(*content))
    writer = replacing(spread, path) if mode == "replace" else spread.write.mode(mode)
    writer.format(fmt).partitionBy(*partition_by).options(**options or {}).save(path)
