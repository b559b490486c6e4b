"""Approximate nearest neighbours with one small-world graph per shard.

Distinct vectors are dealt to shards by a hash. Each shard links its vectors in a hierarchical navigable
small-world graph, kept as flat arrays of neighbour numbers and stored as one row. Queries, in blocks,
descend every shard's graph, and the shards' results are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import read_table, written

#: Vectors in a shard, and queries in a block.
SHARD_ROWS = 4_000
BLOCK_ROWS = 4_000
#: Neighbours of a vector on the lowest level (half as many above), and vectors kept in sight of a search.
NEIGHBOURS = 24
BUILD_SIGHT = 48
SEARCH_SIGHT = 160
TOP_LEVELS = 6


class Graph:
    """A navigable small world of unit vectors: ``links[level][i]`` holds the neighbours of vector ``i``, -1 if none."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray | None = None, entry: int = 0, height: int = 0):
        self.vectors, self.entry, self.height = vectors, entry, height
        built = links is not None
        self.links = links if built else np.full((TOP_LEVELS, len(vectors), NEIGHBOURS), -1, dtype=np.int32)
        if not built:
            draws = np.random.default_rng(len(vectors)).random(len(vectors))
            levels = np.minimum(-np.log(draws) / np.log(NEIGHBOURS / 2), TOP_LEVELS - 1).astype(int)
            for i, level in enumerate(levels.tolist()):
                self._insert(i, level)

    def search(self, query: np.ndarray, sight: int, level: int, entries: list[int]) -> list[tuple[float, int]]:
        """The vectors nearest to ``query`` on one level, best first, keeping ``sight`` of them in view."""
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[entries] = True
        near = [(float(self.vectors[i] @ query), i) for i in entries]
        ahead = [(-s, i) for s, i in near]
        heapq.heapify(near)
        heapq.heapify(ahead)
        links = self.links[level]
        while ahead:
            score, at = heapq.heappop(ahead)
            if len(near) >= sight and -score < near[0][0]:
                break
            around = links[at]
            around = around[around >= 0]
            around = around[~seen[around]]
            seen[around] = True
            for s, i in zip((self.vectors[around] @ query).tolist(), around.tolist()):
                if len(near) < sight:
                    heapq.heappush(near, (s, i))
                    heapq.heappush(ahead, (-s, i))
                elif s > near[0][0]:
                    heapq.heapreplace(near, (s, i))
                    heapq.heappush(ahead, (-s, i))
        return sorted(near, reverse=True)

    def _spread(self, near: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of ``near``, best first, each nearer to the centre than to those chosen before it.

        Places left over go to the best of the rest. The first column of ``near`` holds the scores."""
        scores, numbers = near[:, 0], near[:, 1].astype(np.int64)
        among = self.vectors[numbers] @ self.vectors[numbers].T
        chosen: list[int] = []
        for i in range(len(numbers)):
            if len(chosen) < most and (not chosen or among[i, chosen].max() < scores[i]):
                chosen.append(i)
        rest = [i for i in range(len(numbers)) if i not in set(chosen)]
        return numbers[chosen + rest[: most - len(chosen)]]

    def _insert(self, new: int, level: int) -> None:
        if new == 0:
            self.height = level
            return
        vector, entries = self.vectors[new], [self.entry]
        for at in range(self.height, -1, -1):
            near = self.search(vector, 1 if at > level else BUILD_SIGHT, at, entries)
            entries = [i for _, i in near]
            if at > level:
                continue
            most = NEIGHBOURS if at == 0 else NEIGHBOURS // 2
            own = self._spread(np.array(near), NEIGHBOURS // 2)
            self.links[at, new, : len(own)] = own
            for other in own.tolist():
                row = self.links[at, other]
                free = np.flatnonzero(row[:most] < 0)
                if len(free):
                    row[free[0]] = new
                    continue
                rivals = np.append(row[:most], new)
                scores = self.vectors[rivals] @ self.vectors[other]
                order = np.argsort(-scores, kind="stable")
                row[:most] = self._spread(np.stack([scores[order], rivals[order]], axis=1), most)
        if level > self.height:
            self.entry, self.height = new, level

    def nearest(self, query: np.ndarray, sight: int) -> list[int]:
        entries = [self.entry]
        for level in range(self.height, 0, -1):
            entries = [self.search(query, 1, level, entries)[0][1]]
        return [i for _, i in self.search(query, sight, 0, entries)]


def _matrix(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.float64).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _built(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's vectors, the ids that share each vector, and the graph."""
    vectors = np.array(rows["vector"].tolist(), dtype=np.float64)
    graph = Graph(_unit(vectors))
    links = graph.links[: graph.height + 1]
    return pd.DataFrame(
        {
            "size": [vectors.shape[1]],
            "ids": [rows["ids"].tolist()],
            "vectors": [vectors.tobytes()],
            "links": [links.tobytes()],
            "entry": [graph.entry],
            "height": [graph.height],
        }
    )


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision, summed in one fixed order so that equal vectors tie."""
    dots = (vectors * query).sum(axis=1)
    return dots / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def _found(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The best of a shard for each query of a block."""
    for batch in batches:
        for row in batch.to_pylist():
            vectors, size = _matrix(row["vectors"], row["size"]), row["size"]
            links = np.frombuffer(row["links"], dtype=np.int32).reshape(row["height"] + 1, len(vectors), NEIGHBOURS)
            graph, queries = Graph(_unit(vectors), links, row["entry"], row["height"]), _matrix(row["queries"], size)
            found = []
            for query, own, unit in zip(queries, row["query_ids"], _unit(queries)):
                near = np.array(graph.nearest(unit, max(SEARCH_SIGHT, 2 * most)))
                scores = _cosines(vectors[near], query).tolist()
                best = sorted((-s, i) for s, at in zip(scores, near.tolist()) for i in row["ids"][at] if i != own)
                found += [(own, i, -s) for s, i in best[:most]]
            columns = list(zip(*found)) or [[]] * 3
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["query_id", "vec_id", "score"])


def nearest(rows: DataFrame, queries: DataFrame, most: int = 5, label: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``most`` rows with the largest cosine to each query, other than the query's own row.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id. Rows without
    an id take no part, nor do vectors that are null, zero or empty or hold null or non-finite numbers.
    Vectors meet only vectors of their own length. Every row is indexed; equal vectors are indexed once,
    with the ``most`` + 1 smallest ids that have them, as no query can return more."""

    def sound(table: DataFrame) -> DataFrame:
        table = table.select(F.col(label).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        table = table.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        return table.withColumn("size", F.size("vector"))

    rows = sound(rows)
    same = Window.partitionBy("vector").orderBy("id")
    distinct = (
        rows.withColumn("place", F.row_number().over(same))
        .where(F.col("place") <= most + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .withColumn("size", F.size("vector"))
    )
    distinct = written(distinct, "distinct-vectors")
    shards = 1 + distinct.count() // SHARD_ROWS
    index = (
        distinct.groupBy("size", F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"))
        .applyInPandas(_built, "size int, ids array<array<bigint>>, vectors binary, links binary, entry int, height int")
    )
    index = written(index, "graphs")
    asked = written(sound(queries), "queries")
    blocks = 1 + asked.count() // BLOCK_ROWS

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        packed = np.array(block["vector"].tolist(), dtype=np.float64).tobytes()
        return pd.DataFrame(
            {"size": block["size"][:1], "block": block["block"][:1], "query_ids": [block["id"].tolist()], "queries": [packed]}
        )

    asked = (
        asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .groupBy("size", "block")
        .applyInPandas(pack, "size int, block bigint, query_ids array<bigint>, queries binary")
    )
    meetings = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    meetings = meetings.join(asked, ["size", "block"]).repartition(shards * blocks)
    found = meetings.mapInArrow(lambda b: _found(b, most), "query_id bigint, vec_id bigint, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % 50 == 0))
