"""Placing rows in shards with a hierarchical weighted hash tree.

A row descends from region to rack to shard. At each level every branch draws a number from the row's key
and its own name, scaled by the branch's weight, and the smallest draw wins. A draw depends on no other
branch, so changing weights moves rows only into or out of the subtrees whose weights change.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import read_table, written


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def grid(regions: int, racks: int, shards: int) -> list[Shard]:
    """Equal shards, numbered from 0, in ``racks`` racks in each of ``regions`` regions."""
    places = [(r, k) for r in range(regions) for k in range(racks) for _ in range(shards)]
    return [Shard(f"region{r}", f"rack{k}", i) for i, (r, k) in enumerate(places)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard, in a region of its own: rows then move into the new shard and nowhere else."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"region+{number}", "rack0", number, weight)]


def _draw(keys: list[Column], path: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``: a branch wins in proportion to its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(path)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(weight)


def _descend(keys: list[Column], tree: list[Shard], depth: int, path: str) -> Column:
    if len(tree) == 1:
        return F.lit(tree[0].number)
    branches: dict[str, list[Shard]] = {}
    for shard in tree:
        branches.setdefault(str(shard[depth]), []).append(shard)
    if len(branches) == 1:
        return _descend(keys, tree, depth + 1, f"{path}/{next(iter(branches))}")
    names = list(branches)
    draws = [
        F.struct(_draw(keys, f"{path}/{n}", sum(s.weight for s in branches[n])).alias("draw"), F.lit(i).alias("at"))
        for i, n in enumerate(names)
    ]
    won = F.least(*draws)["at"]
    below = [_descend(keys, branches[n], depth + 1, f"{path}/{n}") for n in names]
    return F.element_at(F.array(*below), won + 1) if depth == 2 else reduce(
        lambda choice, i: choice.when(won == i, below[i]), range(1, len(names)), F.when(won == 0, below[0])
    )


def shard_of(tree: list[Shard], *keys: Column | str) -> Column:
    """The number of the shard that a row's key columns lead to; null keys lead to a shard as well."""
    return _descend([F.col(k) if isinstance(k, str) else k for k in keys], tree, 0, "")


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot", buckets: int = 1024) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are spread over ``buckets`` parts per shard by a hash of their content. Each part is numbered on
    its own and starts where the parts before it end, so no task sees a whole shard. ``rows`` should be a
    stored table, since it is read twice."""
    part, before = "__part", "__before"
    rows = rows.withColumn(part, F.pmod(F.xxhash64(*rows.columns), F.lit(buckets)).cast("int"))
    running = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(shard, part)
        .agg(F.count("*").alias("__rows"))
        .select(shard, part, F.coalesce(F.sum("__rows").over(running), F.lit(0)).alias(before))
    )
    order = Window.partitionBy(shard, part).orderBy(*[c for c in rows.columns if c not in (shard, part)])
    return (
        rows.withColumn(slot, F.row_number().over(order))
        .join(starts, [shard, part])
        .withColumn(slot, (F.col(slot) - 1 + F.col(before)).cast("long"))
        .drop(part, before)
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 16, its place in that shard, and its shard after adding a 17th.

    The document id and the number of shards alone decide. ``size`` is the text's UTF-8 bytes plus one and
    ``text_crc32`` its checksum; a null text counts as empty."""
    tree, text = grid(2, 2, 4), F.coalesce("text", F.lit(""))
    placed = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(tree, "doc_id").alias("shard"),
        shard_of(grown(tree), "doc_id").alias("grown_shard"),
    )
    numbered = with_slots(written(placed, "document-shards"))
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
