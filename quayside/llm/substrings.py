"""Removing long passages that repeat an earlier document.

A *window* is a fixed number of consecutive words. A window's smallest hash among its short word groups is
its *anchor*; equal windows have equal anchors, and neighbouring windows mostly share one, so a document
falls into short runs of windows. Runs whose anchor occurs in several documents are candidates:

1. candidate runs are dealt by anchor to reference shards of bounded size;
2. each shard builds a suffix automaton of its distinct runs, whose states know the smallest document id in
   which their words occur, and streams the runs through it: the matching statistics say for every window
   in which document it occurs first;
3. each document drops all words covered by windows that occur in a document with a smaller id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import read_table, written
from quayside.llm.words import _power_table, mixed, parts, pieces, scan

WINDOW = 50
GROUP = 10
#: Runs longer than this are cut, which bounds a run's length in very repetitive texts.
LONGEST_RUN = 64
#: An anchor with more distinct runs than this is dealt out window by window, so that no shard gets it whole.
MOST_RUNS = 500
SHARD_WORDS = 200_000

RUN = "anchor bigint, segment bigint, doc bigint, digest bigint, start int, windows int"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, doubling the reach in each step."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if reach < width else values


def _runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """The runs of windows that share an anchor, over all texts of a batch at once."""
    words = scan(batch.column("text"))
    count = len(words.hashes) - window + 1
    group = min(GROUP, window)
    doc = np.repeat(np.arange(batch.num_rows), np.diff(words.rows))
    if count <= 0:
        low = high = np.zeros(0, dtype=np.int64)
        anchors = sums = words.hashes[:0]
    else:
        groups = np.zeros(len(words.hashes) - group + 1, dtype=np.uint64)
        for i in range(group):
            groups = groups * np.uint64(0xD1342543DE82EF95) + words.hashes[i : i + len(groups)]
        anchors = _sliding_least(mixed(groups), window - group + 1)
        inside = doc[:count] == doc[window - 1 :]
        begins = inside.copy()
        begins[1:] &= (anchors[1:] != anchors[:-1]) | (doc[1:count] != doc[: count - 1]) | ~inside[:-1]
        place = np.arange(count)
        begins |= inside & ((place - np.maximum.accumulate(np.where(begins, place, 0))) % LONGEST_RUN == 0)
        low = np.flatnonzero(begins)
        stops = np.flatnonzero(begins | ~inside)
        after = np.searchsorted(stops, low, side="right")
        high = np.append(stops, count)[after]
        up, down = _power_table(len(words.hashes) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hashes * up[: len(words.hashes)])))
        sums = mixed((sums[high + window - 1] - sums[low]) * down[low])
        anchors = anchors[low]
    row = doc[low] if len(low) else low
    return pa.RecordBatch.from_arrays(
        [
            pa.array(anchors.view(np.int64)),
            pa.array(sums.view(np.int64)),
            batch.column("doc").take(pa.array(row)),
            batch.column("digest").take(pa.array(row)),
            pa.array((low - words.rows[row]).astype(np.int32)),
            pa.array((high - low).astype(np.int32)),
        ],
        names=["anchor", "segment", "doc", "digest", "start", "windows"],
    )


def _spelled(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """The words of each wanted run; runs of crowded anchors are cut into single windows."""
    for doc, digest, text, wanted in zip(*(batch.column(i).to_pylist() for i in range(4))):
        words = text.encode().split()
        for run in wanted:
            size = 1 if run["crowded"] else run["windows"]
            for start in range(run["start"], run["start"] + run["windows"], size):
                spelled = b" ".join(words[start : start + size + window - 1])
                segment = int.from_bytes(hashlib.blake2b(spelled, digest_size=8).digest(), "big", signed=True)
                yield segment if run["crowded"] else run["anchor"], segment, doc, digest, start, spelled


class Automaton:
    """Suffix automaton over word sequences; each state knows the smallest document id it occurs in."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.length, self.link, self.first = [0], [-1], [1 << 63]

    def _state(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.first.append(1 << 63)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state reached from ``state`` by ``word`` that holds no longer words than that way."""
        reached = self.next[state][word]
        if self.length[reached] == self.length[state] + 1:
            return reached
        copy = self._state(self.length[state] + 1, self.link[reached], dict(self.next[reached]))
        self.link[reached] = copy
        while state >= 0 and self.next[state].get(word) == reached:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes], doc: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            self.first[last] = min(self.first[last], doc)

    def close(self) -> None:
        """A state's words also occur wherever longer words that end in them occur."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            above = self.link[state]
            self.first[above] = min(self.first[above], self.first[state])

    def first_docs(self, words: list[bytes], window: int) -> list[int]:
        """For every window of ``words``, the smallest document id in which it occurs."""
        state, matched, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            found.append(self.first[state] if matched >= window else 1 << 63)
        return found[window - 1 :]


def _matched(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """Stream a shard's runs through its automaton: stretches of windows with the same first document."""
    automaton, runs = Automaton(), [spelled.split(b" ") for spelled in shard["words"]]
    for words, doc in zip(runs, shard["first"].tolist()):
        automaton.add(words, doc)
    automaton.close()
    spans = []
    for words in runs:
        first = np.array(automaton.first_docs(words, window), dtype=np.int64)
        cuts = np.concatenate(([0], np.flatnonzero(first[1:] != first[:-1]) + 1, [len(first)])).tolist()
        spans.append([{"low": a, "high": b, "first": int(first[a])} for a, b in zip(cuts, cuts[1:])])
    return pd.DataFrame({"route": shard["route"], "segment": shard["segment"], "spans": spans})


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For documents (``doc``, ``digest``, ``text``), the word spans that repeat an earlier document.

    One row per document with such spans: ``doc``, ``digest`` and ``spans``, an array of the first word and
    the word after the last. Documents with fewer than ``window`` words or a null id have none."""
    docs = docs.where("doc is not null and text is not null")
    runs = written(
        docs.mapInArrow(lambda batches: (_runs(b, window) for b in pieces(batches, "text")), RUN), "text-runs"
    )
    anchors = (
        runs.groupBy("anchor", "segment")
        .agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
        .groupBy("anchor")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.count("*").alias("runs"))
        .where("low < high")
        .select("anchor", (F.col("runs") > MOST_RUNS).alias("crowded"))
    )
    # As a stored table, so that the join below can split the runs of an anchor that very many texts share.
    anchors = written(anchors, "shared-anchors")
    wanted = (
        runs.join(anchors, "anchor")
        .groupBy("doc", "digest")
        .agg(F.collect_set(F.struct("start", "windows", "anchor", "crowded")).alias("wanted"))
    )

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        for batch in pieces(batches, "text"):
            columns = list(zip(*_spelled(batch, window))) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["route", "segment", "doc", "digest", "start", "words"],
            )

    found = written(
        docs.join(wanted, ["doc", "digest"])
        .select("doc", "digest", "text", "wanted")
        .mapInArrow(spell, "route bigint, segment bigint, doc bigint, digest bigint, start int, words binary"),
        "repeated-runs",
    )
    distinct = found.groupBy("route", "segment").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), F.min("words").alias("words")
    )
    # A single window is its own route; if it occurs in one document only, it repeats nothing.
    distinct = distinct.where("route != segment or first < last").drop("last")
    shards = 1 + found.count() * (window + 20) // SHARD_WORDS
    spans = (
        distinct.groupBy(F.pmod("route", F.lit(shards)).alias("shard"))
        .applyInPandas(
            lambda shard: _matched(shard, window),
            "route bigint, segment bigint, spans array<struct<low: int, high: int, first: bigint>>",
        )
    )
    return (
        found.select("route", "segment", "doc", "digest", "start")
        .join(spans, ["route", "segment"])
        .select("doc", "digest", "start", F.inline("spans"))
        .where("first < doc")
        .groupBy("doc", "digest")
        .agg(
            F.collect_set(
                F.struct(
                    (F.col("start") + F.col("low")).alias("low"),
                    (F.col("start") + F.col("high") + window - 1).alias("high"),
                )
            ).alias("spans")
        )
    )


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words in ``spans``, with their word counts."""
    kept, counts, removed = [], [], []
    for part in parts(text):
        words, low = scan(part), len(kept)
        for i, (value, cuts) in enumerate(zip(part, spans[low : low + len(part)])):
            own = words.of(i)
            count = own.stop - own.start
            counts.append(count)
            if not cuts.as_py():
                kept.append(value.as_py())
                removed.append(0)
                continue
            gone = np.zeros(count + 1, dtype=np.int32)
            for cut in cuts.as_py():
                gone[cut["low"]] += 1
                gone[cut["high"]] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            removed.append(int(gone.sum()))
            # Whatever follows a word up to the next one goes or stays with it.
            edges = np.append(words.starts[own], words.ends[own.stop - 1])
            turns = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
            kept.append(b"".join(words.data[edges[a] : edges[b]].tobytes() for a, b in turns.reshape(-1, 2)).decode())
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
        names=["text", "n_words", "n_removed"],
    )


def without_repeats(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", window: int = WINDOW, counts: bool = False
) -> DataFrame:
    """``docs`` without the passages that repeat a document with a smaller id.

    Every row and column stays; ``text`` loses each word covered by ``window`` consecutive words that also
    occur in a document with a smaller id, judged on the texts as given. With ``counts``, the columns
    ``n_words`` and ``n_removed`` tell each text's words and those removed. A null text stays null. Rows that share an id
    do not count as earlier than each other, and a null id is neither earlier nor later."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, F.col(doc).alias("doc"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    spans = repeated_spans(keyed.select("doc", "digest", "text"), window)
    cut = F.arrow_udf(_cut, "text string, n_words bigint, n_removed bigint")
    joined = keyed.drop("text").join(spans, ["doc", "digest"], "left")
    result = joined.select("row", cut(F.col("row")[text], "spans").alias("cut"))
    return result.select(
        *[F.col("cut.text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns],
        *([F.col("cut.n_words"), F.col("cut.n_removed")] if counts else []),
    )


def joined_words(text: Column) -> Column:
    """The words of ``text``, separated by single spaces."""
    plain = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.btrim(F.regexp_replace(plain, " +", " "))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the words that stay."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(documents, counts=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(joined_words(F.coalesce("text", F.lit(""))), 256).alias("kept_sha256")
    )
