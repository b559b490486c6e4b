"""Classes of near-duplicate documents by order MinHash.

A text becomes the sequence of its five-word shingles, in lower case and without punctuation. For each of
several hash functions, the few shingles with the smallest hashes are taken, every repeated shingle
labelled with its occurrence, and kept in text order: two texts agree on such a sample when they share
most shingles in the same order, which is what edits leave intact. Of the texts that agree on a sample, each
is first compared with two of them, which is enough for copies of one text. Texts that this leaves in
different classes share a sample for another reason, such as a common notice. They are compared wherever
the counts of their shingles allow a similarity of 0.8, which their rarest shingles tell. A comparison is
a banded alignment of the shingles, and links of 0.8 similarity or more join classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import read_table, written
from quayside.llm.words import BLANKS_AND_PUNCTUATION, Words, mixed, parts, pieces, scan, shingles

SHINGLE = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 share one of 16 samples of 4 shingles with a probability over 0.999.
SAMPLES = 16
SAMPLE_SIZE = 4
#: Shingles are counted in 2^20 slots to tell common ones from rare ones. Shared slots cost time, no pairs.
SLOT_BITS = 20
#: One pair in 16 is compared first, then one in 4, then all: pairs that are in one class by then need no comparison.
PORTIONS = (16, 4, 1)

_SEEDS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def _words(column: pa.Array) -> Words:
    return scan(column, BLANKS_AND_PUNCTUATION)


def _content(words: Words) -> np.ndarray:
    """One hash per text of all its words in order."""
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.rows[:-1], np.diff(words.rows)).astype(np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(words.hashes + place * _SEEDS[0]))))
    return mixed(sums[words.rows[1:]] - sums[words.rows[:-1]] + np.diff(words.rows).astype(np.uint64)).view(np.int64)


def _contents(column: pa.Array) -> pa.Array:
    found = [_content(_words(part)) for part in parts(column)]
    return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))


def content_of(text: Column | str) -> Column:
    """A 64-bit hash of a text's words, alike for texts that differ in case, blanks and punctuation only.

    Null texts and texts without words share one value."""
    return F.arrow_udf(_contents, "bigint")(F.lower(text))


def _labelled(hashes: np.ndarray) -> np.ndarray:
    """The shingles of one text, made distinct: from its second occurrence on, one is labelled with it."""
    grams = shingles(hashes, SHINGLE)
    if not len(grams):
        return grams
    order = np.argsort(grams, kind="stable")
    fresh = np.concatenate(([True], grams[order[1:]] != grams[order[:-1]]))
    if not fresh.all():
        place = np.arange(len(grams))
        occurrence = np.empty(len(grams), dtype=np.uint64)
        occurrence[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
        grams = np.where(occurrence > 0, mixed(grams + occurrence), grams)
    return grams


def _samples(hashes: np.ndarray) -> np.ndarray:
    """The order-keeping shingle samples of one text."""
    grams = _labelled(hashes)
    if not len(grams):
        return grams
    size = min(SAMPLE_SIZE, len(grams))
    scattered = grams[None, :] * _SEEDS[:, None]
    least = np.sort(np.argpartition(scattered, size - 1, axis=1)[:, :size], axis=1)
    found = _SEEDS.copy()
    for i in range(size):
        found = mixed(found + grams[least[:, i]])
    return found


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = _words(batch.column("text"))
        samples = [_samples(words.hashes[words.of(i)]) for i in range(batch.num_rows)]
        ends = np.cumsum([0, *map(len, samples)], dtype=np.int32)
        values = pa.array(np.concatenate(samples).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(_content(words)), pa.ListArray.from_arrays(pa.array(ends), values)],
            names=["doc", "content", "samples"],
        )


def aligned(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence on diagonals at most ``band`` apart.

    The columns of an alignment row are the bits of one integer, so a row takes a few operations."""
    common = min(len(left), len(right))
    if not common:
        return 0
    differ = np.flatnonzero(left[:common] != right[:common])
    head = int(differ[0]) if len(differ) else common
    left, right, common = left[head:], right[head:], common - head
    differ = np.flatnonzero(left[::-1][:common] != right[::-1][:common])
    tail = int(differ[0]) if len(differ) else common
    left, right = left[: len(left) - tail], right[: len(right) - tail]
    if not len(left) or not len(right):
        return head + tail
    places: dict[int, int] = {}
    for j, value in enumerate(right.tolist()):
        places[value] = places.get(value, 0) | (1 << j)
    full, window = (1 << len(right)) - 1, (1 << (2 * band + 1)) - 1
    row = full
    for i, value in enumerate(left.tolist()):
        match = places.get(value, 0)
        if match:
            match &= window << (i - band) if i >= band else window >> (band - i)
            hit = row & match
            row = ((row + hit) | (row - hit)) & full
    return head + tail + len(right) - row.bit_count()


def similar(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether the shingles that two texts share in order are ``least`` of all their shingles.

    The band is wide enough for every alignment that reaches ``least``."""
    total = len(left) + len(right)
    needed = least * total / (1 + least)
    if min(len(left), len(right)) < needed - 1e-9 or np.count_nonzero(np.isin(left, right)) < needed - 1e-9:
        return False
    common = aligned(left, right, int(total - 2 * needed) + 1)
    return common >= least * (total - common)


def _verified(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for part in parts(left):
        low = len(found)
        one, two = _words(part), _words(right[low : low + len(part)])
        found += [
            similar(shingles(one.hashes[one.of(i)], SHINGLE), shingles(two.hashes[two.of(i)], SHINGLE))
            for i in range(len(one.rows) - 1)
        ]
    return pa.array(found, pa.bool_())


def connected(links: DataFrame) -> DataFrame:
    """Components of the graph of ``links`` (``a``, ``b``): ``node`` and its component's ``root``.

    Each round every node moves to its smallest neighbour and the links are contracted accordingly. Node
    ids are hashes, so a constant share of the nodes disappears per round, whatever the graph's shape."""
    links = written(links.select("a", "b").where("a != b"), "links")
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        moves = written(moves.select("node", F.least("node", "least").alias("root")), "moves")
        if roots is None:
            roots = moves
        else:
            step = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            roots = written(roots, "roots")
        a, b = (moves.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
        moved = links.join(a, "a").join(b, "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        links = written(moved.where("a != b").distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of ``texts`` (``text``) fall into each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in pieces(batches, "text"):
            words = _words(batch.column("text"))
            for i in range(batch.num_rows):
                np.add.at(found, _slots(_labelled(words.hashes[words.of(i)])), 1)
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(found[filled])], ["slot", "count"])

    counts = texts.select("text").mapInArrow(count, "slot bigint, count bigint").groupBy("slot").agg(F.sum("count").alias("count"))
    found, table = np.zeros(1 << SLOT_BITS, dtype=np.int64), counts.toArrow()
    found[table.column("slot").to_numpy()] = table.column("count").to_numpy()
    return found


def _rarest(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each of ``texts`` (``content``, ``text``), by their ``place`` from the rarest on.

    All texts order shingles alike. Two texts of enough similarity then share one of these."""
    shared = texts.sparkSession.sparkContext.broadcast(_slot_counts(texts))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, chosen, sizes = _words(batch.column("text")), [], []
            for i in range(batch.num_rows):
                grams = _labelled(words.hashes[words.of(i)])
                sizes.append(len(grams))
                most = int(len(grams) * (1 - SIMILARITY) + 1e-9) + 1
                chosen.append(grams[np.lexsort((grams, shared.value[_slots(grams)]))[:most]])
            counts = np.array([len(c) for c in chosen])
            rows = pa.array(np.repeat(np.arange(len(chosen)), counts))
            places = np.concatenate([np.arange(n) for n in counts])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("content").take(rows),
                    pa.array(np.repeat(np.array(sizes), counts).astype(np.int32)),
                    pa.array(places.astype(np.int32)),
                    pa.array(np.concatenate(chosen).view(np.int64)),
                ],
                names=["content", "size", "place", "shingle"],
            )

    return texts.mapInArrow(choose, "content bigint, size int, place int, shingle bigint")


def _possible_pairs(rarest: DataFrame, rooted: DataFrame, portion: int) -> DataFrame:
    """Pairs of texts with different roots that can reach the similarity: one in ``portion``, drawn by hash.

    Two texts share no shingle rarer than the rarest one they share, so its places bound what they share."""
    rarest = written(rarest.join(rooted, "content"), "rooted-shingles")
    met = rarest.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    met = written(met.where("low < high").select("shingle"), "met-shingles")
    two = written(rarest.join(met, "shingle", "left_semi"), "shared-shingles")
    # The shorter text of a pair must hold a larger share of its shingles in common.
    share = SIMILARITY / (1 + SIMILARITY)
    one = two.where(F.col("size") - F.col("place") >= 2 * share * F.col("size") - 1e-6)
    ordered = F.expr("one.size < two.size or one.size = two.size and one.content < two.content")
    fits = F.least(F.expr("one.size - one.place"), F.expr("two.size - two.place")) >= share * F.expr("one.size + two.size") - 1e-6
    drawn = F.pmod(F.xxhash64("one.content", "two.content"), F.lit(portion)) == 0
    apart = F.expr("one.shingle = two.shingle and one.root != two.root")
    pairs = one.alias("one").join(two.alias("two"), apart & ordered & fits & drawn)
    a, b = F.col("one.content"), F.col("two.content")
    return written(pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "possible-pairs")


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose ``texts`` (``content``, ``text``) are similar."""
    left, right = (texts.select(F.col("content").alias(c), F.col("text").alias(f"{c}_text")) for c in "ab")
    found = pairs.join(left, "a").join(right, "b").where(F.arrow_udf(_verified, "boolean")("a_text", "b_text"))
    return found.select("a", "b")


def _classed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Classes of ``texts`` as ``content`` and ``root``, from ``pairs`` of each with two that share a sample."""

    def joined(links: DataFrame) -> DataFrame:
        roots = connected(links).withColumnRenamed("node", "content")
        roots = texts.select("content").join(roots, "content", "left")
        return written(roots.select("content", F.coalesce("root", "content").alias("root")), "joined-classes")

    rooted = joined(_similar_pairs(pairs, texts))
    a, b = (rooted.select(F.col("content").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
    apart = pairs.join(a, "a").join(b, "b").where("a_root != b_root")
    apart = written(apart.select(F.explode(F.array("a_root", "b_root")).alias("root")).distinct(), "open-classes")
    if apart.isEmpty():
        return rooted
    unsettled = rooted.join(apart, "root", "left_semi").select("content")
    rarest = written(_rarest(written(texts.join(unsettled, "content"), "open-texts")), "rarest-shingles")
    for portion in PORTIONS:
        links = written(_similar_pairs(_possible_pairs(rarest, rooted, portion), texts), "similar-pairs")
        if not links.isEmpty():
            rooted = joined(rooted.select(F.col("content").alias("a"), F.col("root").alias("b")).union(links))
    return rooted


def text_classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classes of the texts of ``docs`` (``doc``, ``text``).

    Returns the rows as ``doc`` and ``content``, and one row per distinct content with its class:
    ``content``, ``root`` and ``first``, the smallest document id with that content."""
    docs = docs.select("doc", F.lower("text").alias("text"))
    sketched = written(
        docs.mapInArrow(_sketched, "doc bigint, content bigint, samples array<bigint>"), "text-samples"
    )
    contents = sketched.groupBy("content").agg(F.min("doc").alias("first"))
    samples = sketched.select("content", F.explode("samples").alias("sample")).distinct()
    ends = samples.groupBy("sample").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    # As a stored table, so that the join below can split the rows of a sample that very many texts share.
    ends = written(ends.where("low < high"), "shared-samples")
    pairs = written(
        samples.join(ends, "sample")
        .select("content", F.explode(F.array("low", "high")).alias("other"))
        .where("content != other")
        .select(F.least("content", "other").alias("a"), F.greatest("content", "other").alias("b"))
        .distinct(),
        "candidate-pairs",
    )
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    texts = docs.select(content_of("text").alias("content"), "text").groupBy("content").agg(F.min("text").alias("text"))
    texts = written(texts.join(wanted, "content"), "candidate-texts")
    roots = _classed(pairs, texts)
    classes = contents.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    return sketched.select("doc", "content"), classes


def near_duplicate_classes(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``class_id``, the smallest id in its class.

    Texts that differ in case, blanks and punctuation only are one text; all null texts and texts without
    words form one class. A text of fewer than five words resembles only itself. ``class_id`` is null
    where no row of the class has an id."""
    rows, classes = text_classes(docs.select(F.col(doc).alias("doc"), F.col(text).alias("text")))
    classes = written(classes, "text-classes")
    firsts = classes.groupBy("root").agg(F.min("first").alias("class_id"))
    named = classes.join(firsts, "root").select("content", "class_id")
    return rows.join(named, "content").select(F.col("doc").alias(doc), "class_id")


def one_of_each(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest id.

    Rows without an id come last. Of several rows with the same id and words one stays."""
    _, classes = text_classes(docs.select(F.col(doc).alias("doc"), F.col(text).alias("text")))
    last = F.lit((1 << 63) - 1)
    chosen = classes.groupBy("root").agg(F.min_by("content", F.coalesce("first", last)).alias("content"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    copies = docs.select(content_of(text).alias("content"), row.alias("row")).groupBy("content")
    kept = copies.agg(F.min_by("row", F.coalesce(F.col(f"row.`{doc}`"), last)).alias("row"))
    return kept.join(written(chosen.select("content"), "kept-texts"), "content", "left_semi").select("row.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
