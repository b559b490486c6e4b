"""Telling the language of documents with a bidirectional recurrent network over their bytes.

Two gated recurrent layers read the bytes of a text, one forwards and one backwards, and label every byte with
the probability of each language. A document's probabilities are the mean over its bytes. Texts are read in windows
of ``WINDOW`` bytes, so that thousands of windows advance side by side through the same array operations. The
network is trained in numpy by backpropagation through time, on a bounded sample of labelled passages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import read_table
from quayside.llm.words import parts, text_bytes

#: Bytes that the network reads in a row, and windows that it reads at once.
WINDOW = 128
SIDE_BY_SIDE = 2048
#: State of each direction.
UNITS = 8
#: The symbol that fills up short windows. It keeps the state as it is.
FILL = 256
#: Passages that train the network, over all languages, and how many of them one text gives at most.
SAMPLE = 16_384
PER_TEXT = 8
DRAWS = 64
#: The label of texts without letters.
UNKNOWN = "und"


class Layer(NamedTuple):
    """One direction. ``read`` holds what each byte adds to the reset gate, the update gate and the new state,
    ``keep`` what the last state adds. A gate g opens by (1 + tanh g) / 2."""

    read: np.ndarray
    keep: np.ndarray


class Network(NamedTuple):
    forth: Layer
    back: Layer
    label: np.ndarray
    bias: np.ndarray


def _states(layer: Layer, symbols: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The state before each step and after the last one, for ``symbols`` of shape (steps, windows).

    ``trace`` collects what backpropagation needs."""
    steps, windows = symbols.shape
    states = np.zeros((steps + 1, windows, layer.keep.shape[-1]), dtype=np.float32)
    reset, update, new, kept = (np.empty(states.shape[1:], dtype=np.float32) for _ in range(4))
    for i in range(steps):
        state, following = states[i], states[i + 1]
        for gate, value in enumerate((reset, update)):
            np.take(layer.read[gate], symbols[i], axis=0, out=value, mode="clip")
            np.matmul(state, layer.keep[gate], out=kept)
            value += kept
            np.tanh(value, out=value)
        np.take(layer.read[2], symbols[i], axis=0, out=new, mode="clip")
        np.matmul(state, layer.keep[2], out=kept)
        if trace is not None:
            trace.append((reset.copy(), update.copy(), kept.copy()))
        new += kept
        kept *= reset
        new += kept
        np.tanh(new, out=new)
        np.subtract(state, new, out=following)
        update += 1
        update *= np.float32(0.5)
        following *= update
        following += new
    return states


def _slopes(layer: Layer, symbols: np.ndarray, states: np.ndarray, trace: list, told: np.ndarray) -> Layer:
    """Backpropagation through time: slopes of the layer's weights, given those of its states."""
    keep, pulls = np.zeros_like(layer.keep), np.empty((3, *symbols.shape, states.shape[-1]), dtype=np.float32)
    later = np.zeros(states.shape[1:], dtype=np.float32)
    for i in reversed(range(len(symbols))):
        reset, update, kept = trace[i]
        state, slope = states[i], later + told[i]
        opened = (1 + update) / 2
        # The new state follows from the step's result, unless the gate let nothing of it through.
        new = np.tanh(layer.read[2][symbols[i]] + kept * (1 + reset))
        into = slope * (1 - opened) * (1 - new**2)
        pulls[0, i] = into * kept * (1 - reset**2)
        pulls[1, i] = slope * (state - new) * (1 - update**2) / 2
        pulls[2, i] = into
        back = (pulls[0, i], pulls[1, i], into * (1 + reset))
        later = slope * opened
        for gate, pull in enumerate(back):
            keep[gate] += state.T @ pull
            later += pull @ layer.keep[gate].T
    flat = symbols.ravel()
    columns = np.moveaxis(pulls, -1, 1).reshape(3 * states.shape[-1], -1)
    read = np.stack([np.bincount(flat, weights=c, minlength=FILL + 1) for c in columns])
    return Layer(np.moveaxis(read.reshape(3, states.shape[-1], -1), 1, 2).astype(np.float32), keep)


def _labels(network: Network, forth: np.ndarray, back: np.ndarray) -> np.ndarray:
    """The probability of each language at each position."""
    told = np.concatenate((forth, back), axis=-1) @ network.label + network.bias
    told -= told.max(axis=-1, keepdims=True)
    np.exp(told, out=told)
    told /= told.sum(axis=-1, keepdims=True)
    return told


def _untrained(languages: int, random: np.random.Generator) -> Network:
    def layer() -> Layer:
        read = random.standard_normal((3, FILL + 1, UNITS)).astype(np.float32) * 0.3
        read[:, FILL] = [[0.0], [50.0], [0.0]]
        return Layer(read, random.standard_normal((3, UNITS, UNITS)).astype(np.float32) * 0.3)

    label = random.standard_normal((2 * UNITS, languages)).astype(np.float32) * 0.3
    return Network(layer(), layer(), label, np.zeros(languages, np.float32))


def _flat(network: Network) -> list[np.ndarray]:
    return [*network.forth, *network.back, network.label, network.bias]


def slopes(network: Network, symbols: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """The mean loss over all bytes of the windows ``symbols`` (steps, windows), and the slope of every weight."""
    traces = [], []
    forth = _states(network.forth, symbols, traces[0])
    back = _states(network.back, symbols[::-1], traces[1])
    joined = np.concatenate((forth[1:], back[:0:-1]), axis=-1)
    found = _labels(network, forth[1:], back[:0:-1])
    real = symbols != FILL
    steps, windows = np.nonzero(real)
    loss = -np.log(found[steps, windows, language[windows]] + 1e-9).mean()
    error = found
    error[:, np.arange(symbols.shape[1]), language] -= 1
    error *= real[..., None] / np.float32(max(real.sum(), 1))
    told = error @ network.label.T
    label = np.tensordot(joined, error, axes=([0, 1], [0, 1]))
    forth_slopes = _slopes(network.forth, symbols, forth, traces[0], np.ascontiguousarray(told[..., :UNITS]))
    back_slopes = _slopes(network.back, symbols[::-1], back, traces[1], np.ascontiguousarray(told[::-1, :, UNITS:]))
    return float(loss), [*forth_slopes, *back_slopes, label, error.sum(axis=(0, 1))]


def train(passages: list[bytes], language: np.ndarray, languages: int, turns: int = 500, step: float = 0.03) -> Network:
    """Fit a network to ``passages`` of known ``language`` (0 and up), with batches drawn evenly from all languages."""
    random = np.random.default_rng(4)
    network = _untrained(languages, random)
    length = min(WINDOW // 2, max(map(len, passages)))
    symbols = np.full((len(passages), length), FILL, dtype=np.intp)
    for row, passage in zip(symbols, passages):
        row[: len(passage)] = np.frombuffer(passage[:length], dtype=np.uint8)
    weight = 1 / np.bincount(language, minlength=languages)[language]
    values = _flat(network)
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for turn in range(1, turns + 1):
        drawn = random.choice(len(passages), size=256, p=weight / weight.sum())
        found = slopes(network, np.ascontiguousarray(symbols[drawn].T), language[drawn])[1]
        rate = step * (1 - turn / (turns + 1))
        for value, slope, mean, square in zip(values, found, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return network


def probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """The mean probability of each language over all bytes of each text; zero for empty texts."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    windows = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = offsets[text] + place * WINDOW
    sizes = np.minimum(offsets[text + 1] - starts, WINDOW)
    # Windows of like length go together, so few steps are spent on fill.
    order = np.argsort(-sizes, kind="stable")
    sums = np.zeros((len(text), len(network.bias)))
    for low in range(0, len(order), SIDE_BY_SIDE):
        chosen = order[low : low + SIDE_BY_SIDE]
        steps = np.arange(sizes[chosen[0]])[:, None]
        real = steps < sizes[chosen]
        symbols = data[np.minimum(starts[chosen] + steps, len(data) - 1)].astype(np.intp)
        symbols[~real] = FILL
        forth, back = _states(network.forth, symbols)[1:], _states(network.back, symbols[::-1])[:0:-1]
        found = _labels(network, forth, back)
        sums[chosen] = np.einsum("swl,sw->wl", found, real.astype(np.float32))
    pooled = np.stack([np.bincount(text, weights=s, minlength=len(texts)) for s in sums.T], axis=1)
    return pooled / np.maximum(lengths, 1)[:, None]


def passages(labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` short passages (``text``) of texts with a known ``lang``, at most equally many of each language.

    They are drawn by the hash of the text, from anywhere in it. Each language is drawn in ``DRAWS`` parts, so tasks
    leave out what is over before any rows are sent."""
    languages = labelled.agg(F.count_distinct("lang")).first()[0]
    length = F.length("text")
    place = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.lit(PER_TEXT), F.ceil(length / WINDOW)))))
    drawn = labelled.where(length > 0).select("lang", "text", place.alias("place"))
    start = F.pmod(F.xxhash64("text", "place"), F.greatest(length - WINDOW // 2, F.lit(1))) + 1
    cut = drawn.select("lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text"))
    draw = Window.partitionBy("lang", "draw").orderBy("hash", "text")
    hashed = cut.withColumn("hash", F.xxhash64("text")).withColumn("draw", F.pmod("hash", F.lit(DRAWS)))
    drawn = hashed.withColumn("rank", F.row_number().over(draw)).where(F.col("rank") <= -(-sample // (DRAWS * max(languages, 1))))
    return drawn.select("lang", "text")


def recognizer(labelled: DataFrame):
    """Learn from ``labelled`` (``text``, ``lang``) and return a function from a text column to the language.

    The function's column is a struct of ``lang`` and ``score``, the probability of that language. Null texts and
    texts without letters are 'und' with score 0, as is every text if nothing is labelled."""
    rows = passages(labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())).toArrow()
    names = sorted(set(rows.column("lang").to_pylist()))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not names:
        return lambda text: unknown
    # The order of the collected rows does not matter to what is learned.
    known = sorted(zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()))
    language = np.array([names.index(lang) for lang, _ in known])
    network = train([text.encode() for _, text in known], language, len(names))
    shared = labelled.sparkSession.sparkContext.broadcast((network, names))

    def tell(text: pa.Array) -> pa.Array:
        network, names = shared.value
        found = [probabilities(network, part) for part in parts(text)]
        found = np.concatenate(found) if found else np.zeros((0, len(names)))
        best = found.argmax(axis=1)
        score = np.clip(found[np.arange(len(found)), best], 0, 1)
        return pa.StructArray.from_arrays([pa.array(names).take(pa.array(best)), pa.array(score)], names=["lang", "score"])

    told = F.arrow_udf(tell, "struct<lang: string, score: double>")

    def column(text: str) -> Column:
        return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), told(F.col(text))).otherwise(unknown)

    return column


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them, drawn by document id."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    language = recognizer(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text").alias("told"))
    return found.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"))
