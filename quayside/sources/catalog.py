"""Catalog tables and SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table of the session catalog."""
    return spark.table(name)


def sql_over(spark: SparkSession, statement: str, **frames: DataFrame) -> DataFrame:
    """Run SQL whose ``{name}`` placeholders are the given DataFrames,
    without registering global views (Spark binds them per statement)."""
    return spark.sql(statement, **frames)
