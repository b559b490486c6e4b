"""Reading corpus tables and cutting lineage through tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.session import new_run_dir, read_table

__all__ = ["read_table", "written"]


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor repeats none
    of the work that made them."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
