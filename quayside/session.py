"""Session helpers: shared work folders and table access."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for lineage cuts and job outputs.

    It is ``spark.checkpoint.dir`` when the session names one (the folder every
    executor can reach), else the SparkContext checkpoint folder, else the
    catalog warehouse folder, which managed tables already use."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/quayside-runs/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one estate table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: How many tasks list the folders of a table at most.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def load_folders(spark: SparkSession, reader: DataFrameReader, root: str) -> DataFrame:
    """Load a table of many folders, such as one for each delivery.

    Spark lists each folder in a task of its own, up to 10,000, which takes
    longer than the listing. Here a few tasks for each core share the folders."""
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(usual), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return reader.load(root)
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
