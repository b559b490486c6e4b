"""From raw documents to token ids: the stages that turn a crawl into training data.

``run`` applies them in order. Each stage's result is written before the next one starts, so a stage that
fails can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import encoded, read_vocabulary
from quayside.llm.decontamination import detector
from quayside.llm.near_duplicates import one_of_each
from quayside.llm.quality import good_documents
from quayside.llm.substrings import without_repeats
from quayside.llm.tables import read_table, written


def reject_bad(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop junk and abusive documents."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds, and count characters anew."""
    return without_repeats(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the evaluation benchmark."""
    found = detector(docs, read_table(spark, tables_dir, "benchmark")).leaks("text")
    return docs.where(F.size(found) == 0)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return docs.withColumn("token_ids", encoded("text", read_vocabulary(spark)))


STAGES = [
    ("quality", reject_bad),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
