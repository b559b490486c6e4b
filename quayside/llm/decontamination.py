"""Finding passages of evaluation benchmarks in a corpus, reworded ones included.

Texts are cut into overlapping passages, and each passage is a TF-IDF vector over hashed words. One pass
over the corpus sketches the passages' Gram matrix, whose leading singular vectors span a latent space;
there, passages close to a benchmark passage are candidates. A candidate counts as a leak when the
benchmark text and the document around the passage share a long enough common subsequence of words, and
so do the item's answer and that stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.near_duplicates import aligned
from quayside.llm.tables import read_table
from quayside.llm.words import BLANKS_AND_PUNCTUATION, parts, pieces, scan

#: Half a passage, in words; a passage starts at every multiple of it.
STEP = 16
FEATURES = 1 << 13
RANK = 112
SKETCH = 128
#: Cosine from which a passage is a candidate, and the shares of item and answer that it must hold.
LEAST_COSINE = 0.5
LEAST_SHARE = 0.75
LEAST_ANSWER_SHARE = 0.6
#: Benchmark items that are broadcast together.
ITEM_BLOCK = 2_000


class Item(NamedTuple):
    item: int
    words: np.ndarray
    answer: np.ndarray


class Blocks(NamedTuple):
    """Texts in blocks of ``STEP`` words: each block's distinct hashed words, filled up with 0, and its text.

    A word counts once in a block, or else texts that repeat words would dominate the latent space."""

    features: np.ndarray
    text: np.ndarray


def _blocks(words) -> Blocks:
    """Lay the words of a column out in blocks; every text starts a new one."""
    counts = np.diff(words.rows)
    blocks = -(-counts // STEP)
    before = np.concatenate(([0], np.cumsum(blocks)))
    place = np.arange(len(words.hashes)) + np.repeat(before[:-1] * STEP - words.rows[:-1], counts)
    features = np.zeros(int(before[-1]) * STEP, dtype=np.uint16)
    features[place] = 1 + words.hashes % np.uint64(FEATURES - 1)
    features = np.sort(features.reshape(-1, STEP), axis=1)
    features[:, 1:][features[:, 1:] == features[:, :-1]] = 0
    return Blocks(features, np.repeat(np.arange(len(counts)), blocks))


def _passages(blocks: Blocks, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each passage's words: a block and the next one of the same text."""
    sums = np.empty((len(blocks.text), weights.shape[1]), dtype=np.float32)
    for low in range(0, len(sums), 256):
        np.sum(weights[blocks.features[low : low + 256]], axis=1, out=sums[low : low + 256])
    follows = np.flatnonzero(blocks.text[1:] == blocks.text[:-1])
    passages = sums.copy()
    passages[follows] += sums[follows + 1]
    return passages


def _scan(column: pa.Array):
    return scan(column, BLANKS_AND_PUNCTUATION)


def word_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies of the hashed words over all blocks of ``texts`` (``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in pieces(batches, "text"):
            blocks = _blocks(_scan(batch.column("text")))
            found += np.bincount(blocks.features.ravel(), minlength=FEATURES)
            total += len(blocks.text)
        found[0] = total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(found)], ["feature", "blocks"])

    counts = texts.mapInArrow(count, "feature bigint, blocks bigint").groupBy("feature").agg(F.sum("blocks"))
    found = np.zeros(FEATURES)
    for feature, blocks in counts.collect():
        found[feature] = blocks
    weights = np.log((found[0] + 1) / (found + 1))
    weights[0] = 0
    return weights


def _add_products(found: np.ndarray, blocks: Blocks, passages: np.ndarray) -> None:
    """Add each passage's row to the rows of all words in the passage."""
    # A block's words are in its own passage and in the one that the block before starts.
    twice = passages.copy()
    follows = np.flatnonzero(blocks.text[1:] == blocks.text[:-1])
    twice[follows + 1] += passages[follows]
    words = blocks.features.ravel()
    order = np.argsort(words, kind="stable")
    order = order[np.count_nonzero(words == 0) :]
    firsts = np.flatnonzero(np.diff(words[order].astype(np.int32), prepend=-1))
    for low in range(0, len(firsts), 64):
        part = firsts[low : low + 64]
        end = firsts[low + 64] if low + 64 < len(firsts) else len(order)
        found[words[order[part]]] += np.add.reduceat(twice[order[part[0] : end] // STEP], part - part[0], axis=0)


def latent_space(texts: DataFrame, weights: np.ndarray, rank: int = RANK, sketch: int = SKETCH) -> np.ndarray:
    """Map from hashed words to the leading singular directions of the passages of ``texts``.

    Each task multiplies its passages with a shared random matrix and back; the summed product determines
    the leading singular vectors. Coordinates are scaled to equal spread."""
    random = np.random.default_rng(7).standard_normal((FEATURES, sketch))
    weighted = (weights[:, None] * random).astype(np.float32)
    shared = texts.sparkSession.sparkContext.broadcast(weighted)
    names = [f"c{i}" for i in range(sketch)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((FEATURES, sketch), dtype=np.float32)
        for batch in pieces(batches, "text"):
            blocks = _blocks(_scan(batch.column("text")))
            if not len(blocks.text):
                continue
            passages = _passages(blocks, shared.value)
            _add_products(found, blocks, passages)
        columns = [pa.array(np.arange(FEATURES)), *(pa.array(np.ascontiguousarray(c)) for c in found.T)]
        yield pa.RecordBatch.from_arrays(columns, ["feature", *names])

    schema = "feature bigint, " + ", ".join(f"{n} float" for n in names)
    sums = texts.mapInArrow(multiply, schema).groupBy("feature").agg(*[F.sum(n).alias(n) for n in names])
    product = np.zeros((FEATURES, sketch))
    for row in sums.collect():
        product[row[0]] = row[1:]
    product *= weights[:, None]
    inner = random.T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    sound = values > values[-1] * 1e-9
    if values[-1] <= 0:
        return np.zeros((FEATURES, rank), dtype=np.float32)
    left, spread, _ = np.linalg.svd(product @ (vectors[:, sound] / np.sqrt(values[sound])), full_matrices=False)
    spread = np.maximum(spread[:rank], spread[0] * 1e-6)
    return (weights[:, None] * left[:, :rank] / spread).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _read_items(rows: list) -> tuple[list[Item], pa.Array]:
    """Items with their words and the words of their answers: an item's last sentence if none is given."""
    texts = pa.array([r["text"] or "" for r in rows], pa.string())
    last = [re.split(r"(?<=[.!?])\s+|\n+", t.strip())[-1] for t in texts.to_pylist()]
    answers = pa.array([r["answer"] or end for r, end in zip(rows, last)], pa.string())
    words, ends = _scan(texts), _scan(answers)
    return [Item(r["item"], words.hashes[words.of(i)], ends.hashes[ends.of(i)]) for i, r in enumerate(rows)], texts


def _holds(item: Item, words: np.ndarray) -> float:
    """The share of the item's words that ``words`` holds in order, or 0 if the answer is not among them."""
    present = set(words.tolist())
    if sum(map(present.__contains__, item.words.tolist())) < LEAST_SHARE * len(item.words):
        return 0.0
    share = aligned(item.words, words, len(words) + len(item.words)) / len(item.words)
    if share < LEAST_SHARE:
        return 0.0
    if len(item.answer):
        answer = aligned(item.answer, words, len(words) + len(item.answer)) / len(item.answer)
        if answer < LEAST_ANSWER_SHARE:
            return 0.0
    return share


class Detector:
    """Finds benchmark items in texts. Made by :func:`detector`."""

    def __init__(self, blocks: list, space) -> None:
        self.blocks, self.space = blocks, space

    def leaks(self, text: Column | str) -> Column:
        """The benchmark items that each text holds: an array of ``item`` and ``share``.

        Null and empty texts hold none."""
        none = F.array().cast("array<struct<item: bigint, share: double>>")
        found = [self._leaks(items, text) for items in self.blocks]
        return F.concat(none, *found)

    def _leaks(self, shared, text: Column | str) -> Column:
        space = self.space

        def search(column: pa.Array) -> pa.Array:
            items, queries, owners = shared.value
            found = []
            for part in parts(column):
                words = _scan(part)
                blocks = _blocks(words)
                leaks: list[dict[int, float]] = [{} for _ in range(len(part))]
                firsts = np.searchsorted(blocks.text, np.arange(len(part)))
                passages = _unit(_passages(blocks, space.value))
                for start in range(0, len(passages), 1024):
                    near = np.flatnonzero((passages[start : start + 1024] @ queries.T).ravel() >= LEAST_COSINE)
                    for block, query in zip(*(x.tolist() for x in np.divmod(near, len(queries)))):
                        row = int(blocks.text[block + start])
                        item = items[owners[query]]
                        if item.item in leaks[row]:
                            continue
                        own = words.hashes[words.of(row)]
                        at = (block + start - int(firsts[row])) * STEP
                        reach = len(item.words) + STEP
                        share = _holds(item, own[max(0, at - reach) : at + 2 * STEP + reach])
                        if share:
                            leaks[row][item.item] = share
                found += [[{"item": i, "share": s} for i, s in sorted(x.items())] for x in leaks]
            return pa.array(found, pa.list_(pa.struct([("item", pa.int64()), ("share", pa.float64())])))

        return F.arrow_udf(search, "array<struct<item: bigint, share: double>>")(F.lower(text))


def detector(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> Detector:
    """Fit the latent space to all texts of ``docs`` and index the items of ``benchmark``.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``; items without words or id are left out.
    Items are sent to the tasks in blocks of ``ITEM_BLOCK``."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.lower(text).alias("text"))
    space = latent_space(texts, word_weights(texts))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    # Documents and items are put in lower case by the same function, so that all letters match.
    rows = benchmark.where("item_id is not null").select(
        F.col("item_id").alias("item"), F.lower("text").alias("text"), F.lower(answer).alias("answer")
    )
    blocks, block = [], []

    def close() -> None:
        items, spelled = _read_items(block)
        parts = _blocks(_scan(spelled))
        queries = _unit(_passages(parts, space))
        # The last passage of a longer item is half as long and lies within the one before it.
        whole = (parts.text != np.append(parts.text[1:], -1)) & (parts.text == np.insert(parts.text[:-1], 0, -1))
        if len(queries):
            blocks.append(context.broadcast((items, queries[~whole], parts.text[~whole])))
        block.clear()

    for row in rows.toLocalIterator():
        block.append(row)
        if len(block) == ITEM_BLOCK:
            close()
    if block:
        close()
    return Detector(blocks, context.broadcast(space))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the share of the item's words."""
    docs = read_table(spark, tables_dir, "documents")
    found = detector(docs, read_table(spark, tables_dir, "benchmark")).leaks("text")
    return docs.select("doc_id", F.inline(found)).withColumnRenamed("item", "item_id")
