"""The tree of common beginnings of conversations.

Every distinct sequence of first turns is a node. The tree shows which prompts many conversations share and how many
tokens their common beginnings would save if each were read once.

Tasks gather conversations in a z-fast trie: a node stands for a whole stretch of turns without a branch and is found
by the hash of its beginning at one depth, the multiple of the largest power of two within the stretch. A conversation
finds the place where it leaves the trie by a binary search over its own depth. Each task then expands its
stretches to one row per turn, and Spark adds up the rows of all tasks, so a beginning that a third of all
conversations share costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import read_table, written

#: Turns that a task's trie takes in before it is expanded and emptied.
TRIE_TURNS = 1_000_000
#: Characters of conversation ids that are packed into one row.
PACK = 1 << 16
#: Key of the root, the beginning without turns.
ROOT = b""

PATHS = "conv_id bigint, keys array<binary>, words array<bigint>"
NODES = "key binary, parent binary, depth bigint, words bigint, conv_id bigint, n_convs bigint"


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Stretch:
    """A node of the trie: the turns of one conversation from below its parent's end to depth ``end``."""

    __slots__ = ("conv_id", "end", "ended", "keys", "parent", "words")

    def __init__(self, parent: Stretch | None, keys: list[bytes], words: list[int], end: int, conv_id: int):
        self.parent, self.keys, self.words, self.end = parent, keys, words, end
        self.conv_id, self.ended = conv_id, 0

    @property
    def start(self) -> int:
        return self.parent.end if self.parent else 0


class Trie:
    """A z-fast trie of conversations, each given as the keys of its beginnings by depth (the root's first)."""

    def __init__(self) -> None:
        self.by_handle: dict[bytes, Stretch] = {}
        self.by_first: dict[bytes, Stretch] = {}
        self.root = Stretch(None, [ROOT], [0], 0, -1)
        self.turns = 0

    def _place(self, node: Stretch) -> None:
        self.by_handle[node.keys[fattest(node.start, node.end)]] = node
        self.by_first[node.keys[node.start + 1]] = node

    def exit(self, keys: list[bytes]) -> tuple[Stretch, int]:
        """The node in which a conversation leaves the trie, and the depth to which it follows it."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            middle = fattest(low, high)
            found = self.by_handle.get(keys[middle])
            if found is None:
                high = middle - 1
            elif found.end < len(keys) and found.keys[found.end] == keys[found.end]:
                node, low = found, found.end
            else:
                return found, self._common(found, keys, middle)
        if node.end + 1 < len(keys) and (child := self.by_first.get(keys[node.end + 1])):
            return child, self._common(child, keys, node.end + 1)
        return node, node.end

    @staticmethod
    def _common(node: Stretch, keys: list[bytes], low: int) -> int:
        """The last depth from ``low`` on at which ``keys`` agree with the stretch."""
        high = min(node.end, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.keys[middle] == keys[middle] else (low, middle - 1)
        return low

    def insert(self, conv_id: int, keys: list[bytes], words: list[int]) -> None:
        node, depth = self.exit(keys)
        if depth < node.end:
            # The conversation leaves in the middle of the stretch, whose lower part keeps the node's handle or gets a new one.
            upper = Stretch(node.parent, node.keys, node.words, depth, node.conv_id)
            del self.by_handle[node.keys[fattest(node.start, node.end)]]
            node.parent = upper
            self._place(upper)
            self._place(node)
            node = upper
        if depth + 1 < len(keys):
            node = Stretch(node, keys, words, len(keys) - 1, conv_id)
            self._place(node)
            self.turns += node.end - node.start
        node.ended += 1
        node.conv_id = conv_id if node is self.root and node.ended == 1 else min(node.conv_id, conv_id)

    def expanded(self) -> Iterator[tuple]:
        """One row per node of the full tree: key, parent's key, depth, words, smallest member and members."""
        nodes = sorted({id(n): n for n in self.by_first.values()}.values(), key=lambda n: -n.end)
        members = {id(n): n.ended for n in (*nodes, self.root)}
        for node in nodes:
            above = node.parent
            empty = above is self.root and not members[id(above)]
            above.conv_id = node.conv_id if empty else min(above.conv_id, node.conv_id)
            members[id(above)] += members[id(node)]
            for depth in range(node.start + 1, node.end + 1):
                yield node.keys[depth], node.keys[depth - 1], depth, node.words[depth], node.conv_id, members[id(node)]
        if members[id(self.root)]:
            yield ROOT, None, 0, 0, self.root.conv_id, members[id(self.root)]


def _batch(rows: Iterable[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of bounded size, with the names and types of ``columns``."""
    kinds = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string(), "array<binary>": pa.list_(pa.binary()), "array<bigint>": pa.list_(pa.int64())}
    names, types = zip(*(c.split(" ") for c in columns.split(", ")))
    held = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*held), types)], list(names))

    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield batch()
            held = []
    if held:
        yield batch()


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert the conversations of a task batch by batch; a full trie is given out and begun anew."""
    trie = Trie()
    for batch in batches:
        for conv_id, keys, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "keys", "words"))):
            trie.insert(conv_id, keys, words)
        if trie.turns > TRIE_TURNS:
            yield from _batch(trie.expanded(), NODES)
            trie = Trie()
    yield from _batch(trie.expanded(), NODES)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each beginning of a conversation a key: the hash of its turns."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                keys, words = [ROOT], [0]
                for turn in turns:
                    keys.append(hashlib.blake2b(keys[-1] + turn["told"], digest_size=16).digest())
                    words.append(turn["words"])
                yield conv_id, keys, words

    return _batch(rows(), PATHS)


def conversation_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation with its ``turns`` in order, null turn numbers first: a hash of role and text, and
    the text's words. Turns of equal number are ordered by role, then by the beginning of the text, then by that hash."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    told = F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    order = F.struct(F.col("turn").isNotNull(), "turn", role, F.substring(text, 1, 64))
    numbered = F.struct(order.alias("order"), told.alias("told"), words.alias("words"))
    listed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(numbered)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["told"].alias("told"), t["words"].alias("words"))).alias("turns"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs of ordered conversation ids that end at the same node into texts of bounded length."""

    def rows() -> Iterator[tuple]:
        key, first, ids, size = None, None, [], 0
        for batch in batches:
            for at, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (at != key or size > PACK):
                    yield key, first, ",".join(ids)
                    ids, size = [], 0
                if not ids:
                    key, first = at, conv_id
                ids.append(str(conv_id))
                size += len(ids[-1]) + 1
        if ids:
            yield key, first, ",".join(ids)

    return _batch(rows(), "key binary, first bigint, ids string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the packed ids of each node, which follow each other in order."""

    def rows() -> Iterator[tuple]:
        key, told = None, None
        for batch in batches:
            for at, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if told is None or at != key:
                    if told is not None:
                        yield key, told.hexdigest()
                    key, told = at, hashlib.sha256()
                else:
                    told.update(b",")
                told.update(ids.encode())
        if told is not None:
            yield key, told.hexdigest()

    return _batch(rows(), "key binary, ends_sha256 string")


def ends(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 hash of their ids in order, joined by commas.

    Ids are packed where they lie after a sort by node and id, so a node at which a third of all conversations end is
    spread over many tasks, and one task reads its packed texts only."""
    ended = paths.select(F.element_at("keys", -1).alias("key"), "conv_id")
    ordered = ended.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    packed = ordered.mapInArrow(_packed, "key binary, first bigint, ids string")
    return packed.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hashed, "key binary, ends_sha256 string")


def tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the tree of ``conversations`` (``conv_id``, ``turns`` with ``told`` and ``words`` of each turn).

    ``conv_id`` is the smallest member of the node and ``depth`` its number of turns. ``n_leaves`` and ``saved_tokens``
    cover the node's subtree: nodes without children, and the words of shared turns, once for each member but the first.
    A conversation without turns is a member of the root; without conversations there is no root."""
    paths = written(conversations.mapInArrow(_keyed, PATHS), "conversation-paths")
    found = paths.mapInArrow(_gather, NODES).groupBy("key").agg(
        F.max("parent").alias("parent"),
        F.max("depth").alias("depth"),
        F.max("words").alias("words"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
    )
    nodes = written(found, "tree-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "tree-children")

    # Each node belongs to its smallest member. A conversation adds up what it owns from its end upwards and tells every
    # node on its way, so each node is counted once in each node above it.
    owned = nodes.select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaves")
    )
    steps = paths.join(owned.select("conv_id").distinct(), "conv_id", "left_semi").select("conv_id", F.posexplode("keys").alias("depth", "key"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.join(owned, ["conv_id", "depth"], "left").select("key", *[F.sum(c).over(upwards).alias(c) for c in ("saved", "leaves")])
    totals = sums.groupBy("key").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(totals, "key")
        .join(ends(paths), "key", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def with_shared_openings(conversations: DataFrame, group: int = 20, most: int = 4) -> DataFrame:
    """Begin the conversations of each ``group`` of ids like the group's first one.

    A conversation takes over up to ``most`` - 1 first turns, as many as a checksum of its id says."""
    first = F.col("conv_id") - F.col("conv_id") % group
    openings = conversations.where(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("first"), F.slice("turns", 1, most - 1).alias("opening")
    )
    taken = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")
    joined = conversations.withColumn("first", first).join(openings, "first", "left").withColumn("taken", taken)
    own = F.expr("slice(turns, taken + 1, greatest(size(turns) - taken, 0))")
    head = F.coalesce(F.expr("slice(opening, 1, taken)"), F.expr("slice(turns, 1, 0)"))
    return joined.select("conv_id", F.concat(head, own).alias("turns"))


def conversation_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all conversations, each begun like the first one of its group of twenty."""
    turns = read_table(spark, tables_dir, "conversations")
    return tree(with_shared_openings(conversation_turns(turns)))
