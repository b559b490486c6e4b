"""Byte-level BPE encoding and decoding of whole texts.

Each short word is held as its part boundaries and the merge ranks of adjacent parts, laid out one word
after another in flat arrays. A step finds every word's smallest rank, deletes the boundary inside that
pair, and refreshes the ranks beside it, until no word has a mergeable pair. Words seen before come from
a bounded per-worker cache.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import read_table
from quayside.llm.words import parts

#: How byte-level BPE splits text before merging: contractions, letters, digits, other signs, white space.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_WORDS = 150_000
_NO_MERGE = np.int64(1 << 40)
_codecs: dict[str, Codec] = {}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1 characters stand for
    themselves, and all other bytes, in order, for the characters from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, vocabulary: str):
        told = json.loads(vocabulary)
        letters, ids = _byte_letters(), told["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in told.get("added_tokens", [])}
        spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.spelled = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.byte_ids = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        pairs = np.array([(ids[a] << 20) | ids[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.pattern = regex.compile(WORD_PATTERN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes | None] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids; pairs that never merge get a rank above all others."""
        pairs = (left << 20) | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NO_MERGE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each non-empty word, as the bytes of 32-bit integers."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        parts = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(parts), _NO_MERGE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self.rank(parts[inner], parts[inner + 1])
        done_words, done_parts = [], []
        while len(parts):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(first, append=len(parts))
            smallest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            open_ = smallest < _NO_MERGE
            if not open_.all():
                done_words.append(word[~open_])
                done_parts.append(parts[~open_])
                word, parts, ranks, smallest = word[open_], parts[open_], ranks[open_], smallest[open_]
                if not len(parts):
                    break
            pair = np.flatnonzero(ranks == smallest)
            # In a run such as "aaaa" the pairs overlap: every second one merges.
            begins = np.concatenate(([True], np.diff(pair) != 1))
            place = np.arange(len(pair))
            pair = pair[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            parts[pair] = self.merged[ranks[pair]]
            kept = np.ones(len(parts), dtype=bool)
            kept[pair + 1] = False
            pair = pair - np.arange(len(pair))
            word, parts, ranks = word[kept], parts[kept], ranks[kept]
            touched = np.zeros(len(parts) + 1, dtype=bool)
            touched[pair] = touched[pair - 1] = True
            stale = np.flatnonzero(touched[:-1])
            ranks[stale] = _NO_MERGE
            stale = stale[stale + 1 < len(parts)]
            stale = stale[word[stale] == word[stale + 1]]
            ranks[stale] = self.rank(parts[stale], parts[stale + 1])
        word = np.concatenate(done_words)
        ids = np.concatenate(done_parts)[np.argsort(word, kind="stable")].astype(np.int32)
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        return [ids[a:b].tobytes() for a, b in zip([0, *ends], ends)]

    def learn(self, words: set[str]) -> None:
        new = list(words.difference(self.words))
        if new:
            self.words.update(zip(new, self.merge([w.encode() for w in new])))

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens.

        Most texts are cut at their single spaces, and each piece is looked up whole. A text with white
        space beside a space cannot be cut that way and is split by the pattern."""
        if len(self.words) + len(self.spaced) > CACHED_WORDS:
            self.words, self.spaced = {}, {}
        cut = [t.split(" ") for t in texts]
        new = list(set(chain.from_iterable(p[1:] for p in cut)).difference(self.spaced))
        # A space and plain letters are one word: most pieces need no pattern.
        plain = [p for p in new if p.isascii() and p.isalpha()]
        if plain:
            self.spaced.update(zip(plain, self.merge([b" " + p.encode() for p in plain])))
            new = [p for p in new if p not in self.spaced]
        whole = [not p or p[0].isspace() or p[-1].isspace() for p in new]
        inner = [[] if odd else self.pattern.findall(" " + p) for p, odd in zip(new, whole)]
        heads = [self.pattern.findall(p[0]) for p in cut]
        self.learn(set(chain.from_iterable(inner)) | set(chain.from_iterable(heads)))
        word = self.words.__getitem__
        self.spaced.update((p, None if odd else b"".join(map(word, ws))) for p, odd, ws in zip(new, whole, inner))
        found = []
        for text, pieces, head in zip(texts, cut, heads):
            ids = list(map(self.spaced.__getitem__, pieces[1:]))
            if None in ids:
                ids = self.pattern.findall(text)
                self.learn(set(ids))
                found.append(b"".join(map(word, ids)))
            else:
                found.append(b"".join(map(word, head)) + b"".join(ids))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as the bytes of 32-bit integers; special tokens in a text keep their ids."""
        if not self.cut:
            return self.encode_plain(texts)
        parts = [self.cut.split(t) if any(s in t for s in self.special) else [t] for t in texts]
        plain = iter(self.encode_plain([p for ps in parts for p in ps[::2]]))
        special = {s: np.int32(i).tobytes() for s, i in self.special.items()}
        return [b"".join(special[p] if i % 2 else next(plain) for i, p in enumerate(ps)) for ps in parts]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")


def _codec(shared) -> Codec:
    """This worker's codec for a broadcast vocabulary file."""
    if shared.value not in _codecs:
        _codecs.clear()
        _codecs[shared.value] = Codec(shared.value)
    return _codecs[shared.value]


def read_vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast a vocabulary file: one small file whose size does not depend on the corpus.

    Without ``path`` it is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoded(codec: Codec, column: pa.Array) -> list[bytes]:
    """Ids of each text of a column, as the bytes of 32-bit integers."""
    return list(chain.from_iterable(codec.encode([t or "" for t in part.to_pylist()]) for part in parts(column)))


def _id_lists(found: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def encoded(text: Column | str, vocabulary) -> Column:
    """Token ids of ``text``; null and empty texts have none.

    ``vocabulary`` comes from :func:`read_vocabulary`."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return _id_lists(_encoded(_codec(vocabulary), column))

    return encode(text)


def round_trip(text: Column | str, vocabulary) -> Column:
    """The token ids of ``text`` and the text they spell, as fields ``ids`` and ``decoded``.

    One call does both: Spark would encode twice for :func:`decoded` on top of :func:`encoded`."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(column: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        found = _encoded(codec, column)
        spelled = [codec.decode(np.frombuffer(ids, dtype=np.int32).tolist()) for ids in found]
        return pa.StructArray.from_arrays([_id_lists(found), pa.array(spelled, pa.string())], ["ids", "decoded"])

    return both(text)


def decoded(ids: Column | str, vocabulary) -> Column:
    """The text that token ids spell; null ids spell an empty text, broken UTF-8 becomes U+FFFD."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        return pa.array([codec.decode(x.as_py() or []) for x in column], pa.string())

    return decode(ids)


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Round trip of every document: token count, digest of the ids and digest of the decoded text.

    One row per row of ``documents``; a null text counts as empty."""
    vocabulary = read_vocabulary(spark, vocabulary_path)
    documents = read_table(spark, tables_dir, "documents")
    return (
        documents.select("doc_id", round_trip("text", vocabulary).alias("coded"))
        .select("doc_id", "coded.ids", "coded.decoded")
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.transform("ids", lambda i: i.cast("string")), ","), 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )
