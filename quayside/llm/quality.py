"""Rejecting junk and abusive documents without hand-labelled data.

Several heuristic labellers, which overlap, each flag some kind of bad text. Expectation-maximisation over
the counts of all flag combinations estimates how often each labeller fires on bad and on good documents,
and from that how likely each combination marks a bad one. These posterior labels train a linear scorer over
hashed words and flags, which judges every document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import read_table
from quayside.llm.words import BLANKS, BLANKS_AND_PUNCTUATION, mixed, parts, scan, text_bytes

#: Signs that prose seldom holds.
SYMBOLS = b"#$%&*+<=>@\\^_`{|}~"
#: Common English insults: nouns and adjectives.
INSULTING_NOUNS = "idiot moron loser clown scum trash jerk fool imbecile scumbag dumbass".split()
INSULTING_ADJECTIVES = "stupid pathetic worthless disgusting dumb brainless despicable filthy idiotic moronic".split()
LABELLERS = (
    "many symbols",
    "words marked with symbols",
    "symbols standing alone",
    "mostly capitals",
    "many exclamation marks",
    "words said twice in a row",
    "repeated word pairs",
    "insulting nouns",
    "insulting adjectives",
    "several insults",
)
#: Documents, good and bad, that the estimate starts from: labellers seldom fire on good ones.
PRIOR_DOCUMENTS = np.array([[1000.0], [2.0]])
FEATURES = 1 << 16
#: The scorer is fitted on about this many documents, drawn by a hash from the whole corpus.
TRAINING_DOCUMENTS = 6_000


def _table(values: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[np.frombuffer(values, dtype=np.uint8)] = True
    return found


def _word_hashes(words: list[str]) -> np.ndarray:
    return scan(pa.array([" ".join(words)])).hashes


def _flags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which labellers flag each text (texts x labellers), the texts' hashed words, and where each starts."""
    data, offsets = text_bytes(column)
    words = scan(column, BLANKS_AND_PUNCTUATION, lower=True)
    rows = words.rows

    def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])

    signs, blank, hashes = _table(SYMBOLS)[data], _table(BLANKS)[data], words.hashes
    alone = signs.copy()
    alone[1:] &= blank[:-1]
    alone[:-1] &= blank[1:]
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(rows), 1)
    capitals = per_text((data >= ord("A")) & (data <= ord("Z")), offsets)
    small = per_text((data >= ord("a")) & (data <= ord("z")), offsets)
    text = np.repeat(np.arange(len(column)), np.diff(rows))
    beside = np.zeros(len(hashes), dtype=bool)
    beside[1:] = text[1:] == text[:-1]
    twice = beside.copy()
    twice[1:] &= hashes[1:] == hashes[:-1]
    marked = np.zeros(len(hashes), dtype=bool)
    follows = words.ends < len(data)
    marked[follows] = signs[words.ends[follows]]
    pairs = np.zeros(len(hashes), dtype=np.uint64)
    pairs[1:] = mixed(hashes[:-1] + np.uint64(3) * hashes[1:] + text[1:].astype(np.uint64))
    order = np.argsort(pairs, kind="stable")
    again = np.zeros(len(hashes), dtype=bool)
    again[order[1:]] = pairs[order[1:]] == pairs[order[:-1]]
    nouns = np.isin(hashes, _word_hashes(INSULTING_NOUNS))
    adjectives = np.isin(hashes, _word_hashes(INSULTING_ADJECTIVES))
    flags = np.stack(
        [
            per_text(signs, offsets) > 0.03 * size,
            per_text(marked, rows) > 0.1 * count,
            per_text(alone, offsets) > 0.1 * count,
            (capitals > small) & (capitals >= 20),
            per_text(data == ord("!"), offsets) > 0.05 * size,
            per_text(twice, rows) > 0.2 * count,
            (per_text(again & beside, rows) > 0.5 * count) & (count >= 20),
            per_text(nouns, rows) > 0,
            per_text(adjectives, rows) > 0,
            per_text(nouns | adjectives, rows) > 1,
        ],
        axis=1,
    )
    return flags, (hashes % np.uint64(FEATURES)).astype(np.int32), rows


def _patterns(column: pa.Array) -> pa.Array:
    """Each text's flags as the bits of one integer."""
    found = [_flags(part)[0] @ (1 << np.arange(len(LABELLERS))) for part in parts(column)]
    return pa.array(np.concatenate(found) if found else [], pa.int64())


def flag_pattern(text: Column | str) -> Column:
    """The labellers that flag ``text``, as bits in the order of ``LABELLERS``."""
    return F.arrow_udf(_patterns, "bigint")(text)


def _bits(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(LABELLERS))) & 1


class LabelModel(NamedTuple):
    """How common bad documents are, and how often each labeller fires on good and on bad ones."""

    bad: float
    fires: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that documents with these flags are bad."""
        bits = _bits(patterns)
        told = bits @ np.log(self.fires).T + (1 - bits) @ np.log1p(-self.fires).T
        return 1 / (1 + np.exp(np.clip(told[:, 0] - told[:, 1] + np.log((1 - self.bad) / self.bad), -500, 500)))


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over all documents, given as counts of flag patterns."""
    bits = _bits(patterns)
    weight = np.clip(bits.sum(axis=1) * 0.45, 0.01, 0.95)
    for _ in range(rounds):
        shares = np.stack([counts * (1 - weight), counts * weight])
        fires = (shares @ bits + 0.5) / (shares.sum(axis=1, keepdims=True) + PRIOR_DOCUMENTS)
        bad = float((shares[1].sum() + 0.1) / (counts.sum() + 1))
        model = LabelModel(min(bad, 0.5), np.clip(fires, 1e-5, 1 - 1e-5))
        weight = model.posterior(patterns)
    return model


class Scorer(NamedTuple):
    """Linear weights of hashed words, of flags, and a constant."""

    words: np.ndarray
    flags: np.ndarray
    constant: float

    def score(self, flags: np.ndarray, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        sums = np.diff(np.concatenate(([0.0], np.cumsum(self.words[features])))[rows])
        told = self.constant + flags @ self.flags + sums / np.maximum(np.diff(rows), 1)
        return 1 / (1 + np.exp(np.clip(told, -500, 500)))


def fit_scorer(flags: np.ndarray, features: np.ndarray, rows: np.ndarray, bad: np.ndarray, rounds: int = 150) -> Scorer:
    """Logistic regression of the probability that a document is good, with adaptive steps."""
    sizes = np.diff(rows)
    each = 1 / np.maximum(sizes, 1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    words, votes, constant = np.zeros(FEATURES), np.zeros(flags.shape[1]), np.zeros(1)
    moved = [np.full_like(x, 1e-8) for x in (words, votes, constant)]
    for _ in range(rounds):
        error = Scorer(words, votes, constant[0]).score(flags, features, rows) - (1 - bad)
        by_word = np.bincount(features, weights=(error * each)[text], minlength=FEATURES)
        steps = (by_word - 1e-3 * words, error @ flags - 1e-3 * votes, np.array([error.sum()]))
        for value, step, past in zip((words, votes, constant), steps, moved):
            past += step**2
            value += 0.5 * step / np.sqrt(past)
    return Scorer(words, votes, float(constant[0]))


def quality_score(docs: DataFrame, text: str = "text", most: int = TRAINING_DOCUMENTS) -> Column:
    """Fit labellers and scorer to ``docs``; the result gives the probability that a text is good.

    The label model uses the flags of all documents, the scorer a sample of about ``most``. Null and empty
    texts carry no flags and are scored like unflagged documents."""
    drawn = docs.select(F.col(text).alias("text"), F.xxhash64(*_plain_columns(docs)).alias("draw"))
    counted = drawn.groupBy(flag_pattern("text").alias("pattern")).count().collect()
    if not counted:
        return F.lit(1.0)
    patterns, counts = (np.array([r[i] for r in counted], dtype=np.int64) for i in (0, 1))
    model = label_model(patterns, counts)
    share = int(min(1.0, most / counts.sum()) * (1 << 20))

    def features(column: pa.Array) -> pa.Array:
        found = [_flags(part)[1:] for part in parts(column)]
        ends = np.cumsum([0, *(n for _, rows in found for n in np.diff(rows))], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([f for f, _ in found])))

    sample = (
        drawn.where(F.pmod("draw", F.lit(1 << 20)) < share)
        .limit(2 * most)
        .select(flag_pattern("text").alias("pattern"), F.arrow_udf(features, "array<int>")("text").alias("words"))
        .toArrow()
    )
    pattern = sample.column("pattern").to_numpy()
    words = sample.column("words").combine_chunks()
    rows = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))))
    scorer = fit_scorer(_bits(pattern), words.flatten().to_numpy(), rows.astype(np.int64), model.posterior(pattern))
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(column: pa.Array) -> pa.Array:
        found = [shared.value.score(*_flags(part)) for part in parts(column)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return F.arrow_udf(score, "double")(text)


def _plain_columns(docs: DataFrame) -> list[Column]:
    """The columns that a hash can read, which excludes maps."""
    return [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]


def good_documents(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is good with a probability of ``least`` or more."""
    return docs.where(quality_score(docs, text) >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", quality_score(docs).alias("score")).withColumn("kept", F.col("score") >= 0.5)
