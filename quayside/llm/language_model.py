"""Scoring documents with a log-bilinear language model.

Frequent words are units of their own; all others share units by how they begin. The model predicts a unit
from the one before it: the score of a pair is the product of two learned vectors plus a constant. Spark
counts how often each unit follows each other one over all training documents; noise-contrastive
estimation fits the vectors to these counts, and one matrix product then gives all normalised
log-probabilities. A word that shares its unit gets its share of the unit by its own frequency.

What may follow a word depends on the word itself, not only on its unit: every word seen a few times gets a
vector of its own for the words after it. Given the vectors of the units these are separate small problems,
which Spark spreads over its tasks, so the vocabulary grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import read_table, written
from quayside.llm.words import mixed, parts, pieces, scan

#: Words that are units of their own; the other words share 255 units, and the end of a text is one.
FREQUENT = 768
SHARED = 255
UNITS = FREQUENT + SHARED + 1
END_UNIT = UNITS - 1
#: The counts and vectors of so many most frequent words are sent to all tasks, or of the square root of the
#: number of training tokens if that is more (4 million words for 100 TB). Counts of other words are joined.
KNOWN = 1 << 17
#: A word needs so many occurrences for a vector of its own; until then it uses that of its unit.
LEAST = 3
#: How strongly a word's own vector is drawn to that of its unit, against one observed pair.
OWN_PRIOR = 8.0
#: Words whose vectors one task fits at once.
BLOCK = 512
DIMENSIONS = 32
NOISE = 8.0
#: How strongly the vectors are drawn to zero, against one observed pair; it matters for small corpora only.
PRIOR = 6.0
#: The word that ends every text. No word's hash is kept apart from it, as hashes are spread over 64 bits.
END = np.int64(0)

COUNTS = "word bigint, unit int, count bigint"


def _shared_units(words) -> np.ndarray:
    """The unit that words share by their first two bytes."""
    data = np.append(words.data, np.uint8(0))
    second = np.where(words.ends - words.starts > 1, data[np.minimum(words.starts + 1, len(data) - 1)], 0)
    begin = data[words.starts].astype(np.uint64) * np.uint64(256) + second.astype(np.uint64)
    return (FREQUENT + mixed(begin) % np.uint64(SHARED)).astype(np.int32)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each occurs first, and their summed counts."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], keys[order[1:]] != keys[order[:-1]]))) if len(keys) else order
    return keys[order[first]], order[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, as its hash, occurs in ``texts`` (``text``), with the unit it would share.

    The end of each text counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 << 20):
            words = scan(batch.column("text"), lower=True)
            keys, first, counts = _summed(words.hashes.view(np.int64), np.ones(len(words.hashes), np.int64))
            units = _shared_units(words)[first]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(keys, END)),
                    pa.array(np.append(units, END_UNIT).astype(np.int32)),
                    pa.array(np.append(counts, batch.num_rows)),
                ],
                ["word", "unit", "count"],
            )

    return texts.mapInArrow(count, COUNTS).groupBy("word", "unit").agg(F.sum("count").alias("count"))


class Lexicon(NamedTuple):
    """The most frequent words by hash, with their counts and units, and the totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    tokens: int
    types: int
    unit_tokens: np.ndarray
    unit_types: np.ndarray

    def contexts(self, words, units: np.ndarray) -> np.ndarray:
        """What each word is for the word after it: ``UNITS`` plus its place if it has a vector of its own, else its unit."""
        if not len(self.words):
            return units
        hashes = words.hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        own = (self.words[at] == hashes) & (self.counts[at] >= LEAST) & (units >= FREQUENT)
        return np.where(own, UNITS + at, units)

    def look_up(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, unit and place of each word; words outside the lexicon have the count -1."""
        hashes = words.hashes.view(np.int64)
        units = _shared_units(words)
        if not len(self.words):
            return np.full(len(hashes), -1), units, units
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[at] == hashes
        return np.where(found, self.counts[at], -1), np.where(found, self.units[at], units), hashes


def lexicon(counts: DataFrame) -> Lexicon:
    """Collect the most frequent words (see ``KNOWN``) of a stored table of counts, and its totals."""
    size = max(KNOWN, isqrt(counts.agg(F.sum("count")).first()[0] or 0))
    top = counts.where(F.col("word") != int(END)).orderBy(F.desc("count"), "word").limit(size).toArrow()
    words, units, found = (top.column(c).to_numpy() for c in ("word", "unit", "count"))
    units = np.where(np.arange(len(words)) < FREQUENT, np.arange(len(words)), units).astype(np.int32)
    tokens, types = np.zeros(UNITS, np.int64), np.zeros(UNITS, np.int64)
    for row in counts.groupBy("unit").agg(F.sum("count").alias("tokens"), F.count("*").alias("types")).collect():
        tokens[row["unit"]], types[row["unit"]] = row["tokens"], row["types"]
    all_tokens, all_types = int(tokens.sum()), int(types.sum())
    own = np.arange(len(words)) < FREQUENT
    np.subtract.at(tokens, top.column("unit").to_numpy()[own], found[own])
    np.subtract.at(types, top.column("unit").to_numpy()[own], 1)
    order = np.argsort(words)
    return Lexicon(words[order], found[order], units[order], all_tokens, all_types, tokens, types)


def _sequence(words, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's unit and the unit before it; every text begins and ends with the end unit."""
    following = np.insert(units, words.rows[1:], END_UNIT)
    before = np.concatenate(([END_UNIT], following[:-1])) if len(following) else following
    return before, following


def pair_counts(texts: DataFrame, shared) -> DataFrame:
    """How often each unit follows each context in ``texts``, as ``pair`` (context times ``UNITS`` plus unit) and ``count``.

    Contexts below ``UNITS`` are units, with all their words; the others are single words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])

        found = np.zeros(UNITS * UNITS, dtype=np.int64)
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in pieces(batches, "text"):
            words = scan(batch.column("text"), lower=True)
            units = shared.value.look_up(words)[1]
            before, following = _sequence(words, units)
            found += np.bincount(before.astype(np.int64) * UNITS + following, minlength=UNITS * UNITS)
            context = _sequence(words, shared.value.contexts(words, units))[0]
            own = context >= UNITS
            fresh = context[own].astype(np.int64) * UNITS + following[own]
            pairs, _, counts = _summed(np.append(pairs, fresh), np.append(counts, np.ones(len(fresh), np.int64)))
            if len(pairs) > 1 << 21:
                yield rows(pairs, counts)
                pairs, counts = pairs[:0], counts[:0]
        yield rows(pairs, counts)
        yield rows(np.flatnonzero(found), found[found > 0])

    return texts.mapInArrow(count, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))


def unit_pairs(pairs: DataFrame) -> np.ndarray:
    """The counts between units: at most ``UNITS`` squared numbers."""
    found, table = np.zeros(UNITS * UNITS), pairs.where(F.col("pair") < UNITS * UNITS).toArrow()
    found[table.column("pair").to_numpy()] = table.column("count").to_numpy()
    return found.reshape(UNITS, UNITS)


class Model(NamedTuple):
    """Vectors of the units as contexts (``before``) and as what follows (``after``), constants, and noise."""

    before: np.ndarray
    after: np.ndarray
    constant: np.ndarray
    noise: np.ndarray

    def log_totals(self, contexts: np.ndarray) -> np.ndarray:
        """What to subtract from the scores after each context so that the probabilities of all units add up to 1."""
        told = (contexts @ self.after.T + self.constant).astype(np.float64)
        most = told.max(axis=1)
        return most + np.log(np.exp(told - most[:, None]).sum(axis=1))

    def table(self) -> np.ndarray:
        """The log-probability of every unit (columns) after every unit (rows)."""
        told = self.before @ self.after.T + self.constant
        return (told - self.log_totals(self.before)[:, None]).astype(np.float32)


def fit(pairs: np.ndarray, rounds: int = 120, step: float = 0.05) -> Model:
    """Train the vectors of the units.

    The model learns to tell each observed pair from ``NOISE`` noise pairs drawn by unit frequency. Sums
    over the counted pairs replace the draws."""
    random = np.random.default_rng(3)
    noise = (pairs.sum(axis=0) + 1) / (pairs.sum() + UNITS)
    contexts = pairs.sum(axis=1)
    seen = (pairs / max(pairs.sum(), 1)).astype(np.float32)
    drawn = (NOISE * np.outer(contexts / max(contexts.sum(), 1), noise)).astype(np.float32)
    prior = np.float32(PRIOR / max(pairs.sum(), 1))
    offset = np.log(NOISE * noise).astype(np.float32)
    before = (random.standard_normal((UNITS, DIMENSIONS)) * 0.1).astype(np.float32)
    after = (random.standard_normal((UNITS, DIMENSIONS)) * 0.1).astype(np.float32)
    constant = np.log(noise).astype(np.float32)
    values = (before, after, constant)
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for turn in range(1, rounds + 1):
        told = before @ after.T + constant - offset
        real = 1 / (1 + np.exp(-np.clip(told, -30, 30)))
        error = seen * (1 - real) - drawn * real
        slopes = (error @ after - prior * before, error.T @ before - prior * after, error.sum(axis=0))
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += step * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-9)
    return Model(before, after, constant, noise.astype(np.float32))


def own_vectors(counts: np.ndarray, start: np.ndarray, model: Model, rounds: int = 5) -> np.ndarray:
    """Fit a vector for each word (row) to the ``counts`` of the units after it, beginning with its unit's (``start``).

    The vectors of what follows stay as they are. Each word is told from noise as the units are, by Newton
    steps whose curvature is the mean of all words'."""
    seen = counts.sum(axis=1, keepdims=True)
    drawn = NOISE * model.noise
    offset, found = np.log(drawn), start.copy()
    directions = None
    for _ in range(rounds):
        real = 1 / (1 + np.exp(-np.clip(found @ model.after.T + model.constant - offset, -30, 30)))
        if directions is None:
            weight = ((counts / np.maximum(seen, 1) + drawn) * real * (1 - real)).mean(axis=0)
            curvature, directions = np.linalg.eigh((model.after * weight[:, None]).T @ model.after)
        slope = (counts - (counts + seen * drawn) * real) @ model.after - OWN_PRIOR * (found - start)
        found += (slope @ directions / (1.5 * seen * np.maximum(curvature, 0) + OWN_PRIOR)) @ directions.T
    return found


def fit_words(pairs: DataFrame, known: Lexicon, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each word of ``known`` as a context, and what to subtract from its scores.

    Blocks of words are fitted apart; a block has at most ``BLOCK`` times ``UNITS`` counts."""
    shared = pairs.sparkSession.sparkContext.broadcast((known.units, model))

    def fit_block(table: pa.Table) -> pa.Table:
        units, core = shared.value
        place, unit = np.divmod(table.column("pair").to_numpy() - UNITS * UNITS, UNITS)
        places, row = np.unique(place, return_inverse=True)
        counts = np.zeros((len(places), UNITS), np.float32)
        counts[row, unit] = table.column("count").to_numpy()
        vectors = own_vectors(counts, core.before[units[places]], core)
        listed = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), DIMENSIONS).cast(pa.list_(pa.float32()))
        return pa.table({"place": places, "vector": listed, "total": core.log_totals(vectors).astype(np.float32)})

    block = F.floor((F.col("pair") / UNITS - UNITS) / BLOCK).alias("block")
    own = pairs.where(F.col("pair") >= UNITS * UNITS).groupBy(block)
    found = own.applyInArrow(fit_block, "place bigint, vector array<float>, total float").toArrow()
    vectors, totals = np.zeros((len(known.words), DIMENSIONS), np.float32), np.zeros(len(known.words), np.float32)
    places = found.column("place").to_numpy()
    vectors[places] = found.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    totals[places] = found.column("total").to_numpy()
    return vectors, totals


SCORED = "doc bigint, n_tokens bigint, n_known bigint, base double, model double, rare array<bigint>"


def _scored(shared) -> Column:
    def score(text: pa.Array) -> pa.Array:
        found = [_score(part, *shared.value) for part in parts(text)]
        return pa.concat_arrays(found) if found else _score(text, *shared.value)

    kind = "struct<n_tokens: bigint, n_known: bigint, base: double, model: double, rare: array<bigint>>"
    return F.arrow_udf(score, kind)("text")


def _score(text: pa.Array, known: Lexicon, model: Model, table: np.ndarray, vectors: np.ndarray, totals: np.ndarray) -> pa.Array:
    """Sums over each text's tokens. The counts of its rare words are still missing from both scores."""
    words = scan(text, lower=True)
    counts, units, hashes = known.look_up(words)
    before, following = _sequence(words, units)
    rows = words.rows + np.arange(len(words.rows))
    told = table[before, following]
    context = _sequence(words, known.contexts(words, units))[0]
    own = np.flatnonzero(context >= UNITS)
    place, unit = context[own] - UNITS, following[own]
    told[own] = np.einsum("ij,ij->i", vectors[place], model.after[unit]) + model.constant[unit] - totals[place]

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])

    share = np.log10(np.maximum(counts, 0) + 1.0)
    total = np.log10(known.tokens + known.types + 1.0)
    ends = np.log10(len(text) and known.unit_tokens[END_UNIT] + 1.0)
    within = np.where(units >= FREQUENT, share - np.log10(known.unit_tokens + known.unit_types + 1.0)[units], 0.0)
    tokens = np.diff(words.rows) + 1
    rare = counts < 0
    rare_ends = np.concatenate(([0], np.cumsum(per_text(rare, words.rows)))).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.array(tokens),
            pa.array(per_text(~rare, words.rows) + int(known.unit_tokens[END_UNIT] > 0)),
            pa.array(per_text(share, words.rows) + ends - tokens * total),
            pa.array(per_text(told / np.log(10), rows) + per_text(within, words.rows)),
            pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(hashes[rare].view(np.int64))),
        ],
        names=["n_tokens", "n_known", "base", "model", "rare"],
    )


def scores(docs: DataFrame, training: DataFrame, label: str = "doc_id", text: str = "text") -> DataFrame:
    """Score the texts of ``docs`` with a model of the texts of ``training``.

    One row per row of ``docs``: its id, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequency) and ``score`` (by the
    model). A null text is empty and consists of its end."""
    context = docs.sparkSession.sparkContext
    training = training.select(F.col(text).alias("text"))
    counts = written(word_counts(training), "word-counts")
    known = lexicon(counts)
    pairs = written(pair_counts(training, context.broadcast(known)), "pair-counts")
    model = fit(unit_pairs(pairs))
    shared = context.broadcast((known, model, model.table(), *fit_words(pairs, known, model)))
    scored = docs.select(F.col(label).alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    scored = written(
        scored.select("doc", "row", _scored(shared).alias("told")).select("doc", "row", "told.*"),
        "scored-texts",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "count"), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("count") + 1.0)).alias("more"), F.count("*").alias("known"))
    )
    more, found = F.coalesce("more", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return scored.join(rare, "row", "left").select(
        F.col("doc").alias(label),
        "n_tokens",
        (F.col("n_known") + found).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model trained on six sevenths of them, drawn by document id."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = scores(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
