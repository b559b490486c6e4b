"""How the word use of each source differs from that of the other sources of its language.

The terms of a language are the words in at least ``least_docs`` of its documents. Every source and the whole
language give each term a share in billionths, which is never zero. What a source's share p costs against another
share q is (p - q)^2 / q; the sum over all terms says how far two sources lie apart, and single terms with a high
cost are those the source overuses. All arithmetic is in whole numbers, so results do not depend on the order of work.

Terms are dealt into blocks of bounded size. A task gets the sorted (term, count) arrays of the sources in one
block and merges them pair by pair: terms that both have, that one has, and that neither has are priced both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import read_table, written
from quayside.llm.words import pieces, text_bytes

#: Shares are counted in billionths.
WHOLE = 1_000_000_000
#: Rows of term counts that one block of terms holds, about.
BLOCK_ROWS = 200_000
#: Sources whose arrays one task holds twice at most.
TILE = 64

#: ASCII characters that are no letters.
_GAPS = bytes(b for b in range(128) if not chr(b).isalpha())
_LETTER = bytes(b not in _GAPS for b in range(256))
_LOWER = bytes(range(256)).lower()

COUNTS = "lang string, source string, term string, count bigint, docs bigint"


def _terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of a text column in a row, as a dictionary array, and how many each text has."""
    data, offsets = text_bytes(column)
    spelled = data.tobytes()
    letter = np.frombuffer(spelled.translate(_LETTER) + b"\0", dtype=bool)
    fresh = np.ones(len(letter), dtype=bool)
    np.logical_not(letter[:-1], out=fresh[1:])
    fresh[offsets] = True
    starts = np.flatnonzero(letter & fresh)
    # Without the gaps the terms follow each other directly, so their first letters bound them.
    before = np.cumsum(letter, dtype=np.int64)[starts] - 1
    letters = spelled.translate(_LOWER, _GAPS)
    bounds = np.append(before, len(letters))
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return terms.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms by language and source, and the documents that hold them."""
    for batch in pieces(batches, "text", 4 << 20):
        terms, lengths = _terms(batch.column("text"))
        if not len(terms):
            continue
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        rows = np.repeat(np.arange(batch.num_rows), lengths)
        word = group[rows] * len(terms.dictionary) + terms.indices.to_numpy()
        uses, times = np.unique(word * batch.num_rows + rows, return_counts=True)
        word = uses // batch.num_rows
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        group, term = np.divmod(word[first], len(terms.dictionary))
        yield pa.RecordBatch.from_arrays(
            [
                lang.dictionary.take(pa.array(group // len(source.dictionary))),
                source.dictionary.take(pa.array(group % len(source.dictionary))),
                terms.dictionary.take(pa.array(term)).cast(pa.string()),
                pa.array(np.add.reduceat(times, first)),
                pa.array(np.diff(np.append(first, len(word)))),
            ],
            ["lang", "source", "term", "count", "docs"],
        )


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each source of a language uses each term, and in how many documents."""
    keys = ["lang", "source", "term"]
    return docs.mapInArrow(_count, COUNTS).groupBy(*keys).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: str, tokens: str, types: str) -> Column:
    """The share of a term in billionths. Decimals hold the product for counts of any size."""
    return F.expr(f"1 + ({WHOLE} * cast({count} + 1 as decimal(20, 0))) div ({tokens} + {types})")


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """The same as array, by long division: products stay in 64 bits for totals up to 10^15."""
    whole, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


def costs(p, q) -> np.ndarray:
    return (p - q) ** 2 // q


def merged(a: tuple, b: tuple) -> tuple[int, int, int]:
    """What the terms of two sources cost from a to b and from b to a, and how many terms either has.

    Each source is (sorted terms, their shares, the share of an absent term)."""
    if len(a[0]) > len(b[0]):
        back, forth, either = merged(b, a)
        return forth, back, either
    at = np.searchsorted(b[0], a[0])
    both = np.zeros(len(a[0]), dtype=bool)
    inside = at < len(b[0])
    both[inside] = b[0][at[inside]] == a[0][inside]
    only_b = np.ones(len(b[0]), dtype=bool)
    only_b[at[both]] = False
    p = np.concatenate((a[1][both], a[1][~both], np.full(only_b.sum(), a[2])))
    q = np.concatenate((b[1][at[both]], np.full((~both).sum(), b[2]), b[1][only_b]))
    return int(costs(p, q).sum()), int(costs(q, p).sum()), len(p)


PAIRS = "lang string, source string, item string, value bigint"


def _pair_costs(arrays: pa.Table, sources: pa.Table) -> pa.Table:
    """Merge the arrays of every two sources that meet in this task, both ways."""
    held = {r["source"]: r for r in arrays.select(["source", "terms", "counts"]).to_pylist()} if len(arrays) else {}
    tiles, found = {}, []
    for row in sources.to_pylist():
        own, total = held.get(row["source"]), row["tokens"] + row["types"]
        if total:
            terms, counts = (np.array(own[c] if own else [], dtype=np.int64) for c in ("terms", "counts"))
            merging = (terms, shares(counts, total), 1 + WHOLE // total)
        else:
            merging = None
        tiles.setdefault(row["tile"], []).append((row, merging))
    pairs = combinations(*tiles.values(), 2) if len(tiles) == 1 else product(*tiles.values())
    for (one, a), (other, b) in pairs:
        forth = back = 0
        if a is not None:
            forth, back, either = merged(a, b)
            # Terms that neither has: the first block prices all terms so, and each block takes back those it has.
            absent = (one["types"] if one["block"] == 0 else 0) - either
            forth, back = forth + absent * int(costs(a[2], b[2])), back + absent * int(costs(b[2], a[2]))
        found += [(one["lang"], one["source"], other["source"], forth), (one["lang"], other["source"], one["source"], back)]
    columns = zip(*found) if found else [[]] * 4
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "item", "value"])


def _tiled(df: DataFrame) -> DataFrame:
    """Send each row of a source to every task in which its tile meets another tile or itself."""
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    met = df.withColumn("other", other)
    return met.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})


def pair_divergences(kept: DataFrame, groups: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The cost of every source against every other source of its language, over all terms."""
    blocks = kept.count() // block_rows + 1
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    numbered = kept.withColumn("block", block).withColumn(
        "number", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term"))
    )
    arrays = numbered.groupBy("lang", "block", "source").agg(F.array_sort(F.collect_list(F.struct("number", "count"))).alias("uses"))
    arrays = arrays.select("lang", "block", "source", F.col("uses.number").alias("terms"), F.col("uses.count").alias("counts"))
    columns = ["lang", "source", "tile", "tiles"]
    arrays = _tiled(arrays.join(groups.select(*columns).toDF(*columns), ["lang", "source"]))
    sources = _tiled(groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int")))))
    keys = ["lang", "block", "low", "high"]
    priced = arrays.groupBy(*keys).cogroup(sources.groupBy(*keys)).applyInArrow(_pair_costs, PAIRS)
    return priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def overused_terms(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms that each source uses more than its language does, with their cost."""
    found = kept.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        F.col("term").alias("item"),
        _share("count", "tokens", "types").alias("p"),
        _share("lang_count", "lang_tokens", "types").alias("q"),
    )
    return found.where("p > q").select("lang", "source", "item", F.expr("((p - q) * (p - q)) div q").alias("value"))


def divergences(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    least_docs: int = 3,
    top: int = 200,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare the sources of each language by the words they use.

    Rows of ``part`` 'pair' say how far each source (``source``) lies from each other one (``item``); those of
    'term' list the ``top`` terms that the source overuses most. ``rank`` counts from 1 in each part of a source, by
    falling ``value``, then by ``item``. A null text, language or source is an empty one; a language without terms
    has pairs of value 0, and a table without rows gives none."""
    told = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = written(term_counts(told), "term-counts")
    uses = Window.partitionBy("lang", "term")
    kept = counts.withColumns(
        {
            "lang_docs": F.sum("docs").over(uses),
            "lang_count": F.sum("count").over(uses),
            "first": (F.min("source").over(uses) == F.col("source")).cast("int"),
        }
    ).where(F.col("lang_docs") >= least_docs)
    kept = written(kept.select("lang", "source", "term", "count", "lang_count", "first"), "kept-terms")
    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("tokens"), F.sum("first").alias("types"))
    groups = told.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0)
    whole = groups.groupBy("lang").agg(F.sum("tokens").alias("lang_tokens"), F.sum("types").alias("types"))
    tile = F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / TILE).cast("int")
    groups = groups.drop("types").join(whole, "lang").withColumn("tile", tile)
    groups = written(groups.withColumn("tiles", F.max("tile").over(Window.partitionBy("lang")) + 1), "term-groups")
    kept = kept.drop("first")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pair_divergences(kept, groups, block_rows).withColumn("rank", F.row_number().over(by_value))
    terms = overused_terms(kept, groups).withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    parts = [df.withColumn("part", F.lit(part)).select(*columns) for part, df in (("pair", pairs), ("term", terms))]
    return parts[0].unionByName(parts[1])


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return divergences(read_table(spark, tables_dir, "documents"))
