"""Document lengths from flat token files.

A token file is nothing but token ids of one width, each document ended by a separator id, without an
index. The files are cut into blocks that tasks search independently. A document that crosses blocks is
put together afterwards: a running maximum over the blocks tells each one where the last separator before
it lies, and a running sum how many documents ended before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import written

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 2


def _read(path: str, start: int, size: int) -> bytes:
    """A stretch of a file in any store that pyarrow knows; a path without a scheme is a mounted one."""
    if path.startswith("file:") or "://" not in path:
        store, path = fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    else:
        store, path = fs.FileSystem.from_uri(path)
    with store.open_input_file(path) as file:
        return file.read_at(size, start)


def document_lengths(
    spark: SparkSession, folder: str, separator: int, kind: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents of all token files in ``folder``, which every executor can reach.

    ``kind`` is the numpy type of a token id. One row per document: its ``file``, its ``document`` number in
    the file from 0, ``start`` (its first token's place in the file) and ``n_tokens`` without the separator.
    Tokens after a file's last separator are a document too; an empty file has none."""
    width = np.dtype(kind).itemsize
    block_bytes -= block_bytes % width
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.select(F.col("path").alias("file"), "length").where("length > 0")
    count = files.agg(F.sum(F.ceil(F.col("length") / block_bytes))).first()[0] or 1
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(length - 1) div {block_bytes}"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, block in zip(*(batch.column(i).to_pylist() for i in range(3))):
                start = block * block_bytes
                data = _read(file, start, min(block_bytes, length - start))
                tokens = np.frombuffer(data, dtype=kind, count=len(data) // width)
                ends = np.flatnonzero(tokens == separator) + start // width
                if start + block_bytes >= length and len(tokens) and tokens[-1] != separator:
                    ends = np.append(ends, length // width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block]), pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "ends"]
                )

    found = blocks.repartition(1 + int(count) // BLOCKS_PER_TASK, "file", "block").mapInArrow(
        search, "file string, block bigint, ends array<bigint>"
    )
    found = written(found, "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last")).where("n > 0")
    carried = carried.select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last"),
    )
    return (
        found.join(carried, ["file", "block"])
        .select("file", "documents", "last", "ends", F.posexplode("ends").alias("at", "end"))
        .withColumn("start", 1 + F.when(F.col("at") == 0, F.col("last")).otherwise(F.get("ends", F.col("at") - 1)))
        .select("file", (F.col("documents") + F.col("at")).alias("document"), "start", (F.col("end") - F.col("start")).alias("n_tokens"))
    )
