"""BPE, page text, token files, shards and word scanning against plain versions on small made-up rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm import bpe, sharding, token_files
from quayside.llm.html_text import shown_text, visible_text
from quayside.llm.words import pieces, scan

TEXTS = [
    None,
    "",
    " ",
    "a  b",
    "it's they'll  go\n\n now \t",
    "hello<|endoftext|> world<|endoftext|>",
    "日本語のテキスト und Übung",
    "aaaaaaaaaaaaaaaaaaaaaaaa",
    "x\x85y \x1c z\xa0q",
    "12345 ½ 🙂🙂",
    "word " * 3000,
    "ab" * 4000,
    "it's they'll  go\n\n now \t",
]


def test_words_match_a_plain_split():
    column = pa.array(TEXTS)
    words = scan(column, lower=True)
    found = [[words.text(w) for w in range(words.rows[i], words.rows[i + 1])] for i in range(len(TEXTS))]
    assert found == [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) for t in TEXTS]
    spelled = dict(zip(words.hashes.tolist(), (w for row in found for w in row)))
    assert len(spelled) == len(set(spelled.values()))
    cut = list(pieces([pa.record_batch({"t": column})], "t", 100))
    assert sum(b.num_rows for b in cut) == len(TEXTS)
    assert np.array_equal(np.concatenate([scan(b.column(0), lower=True).hashes for b in cut]), words.hashes)


def test_bpe_matches_the_tokenizers_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = Tokenizer.from_file(file).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    shared = bpe.read_vocabulary(spark, file)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    rows = rows.withColumn("ids", bpe.encoded("text", shared)).withColumn("back", bpe.decoded("ids", shared))
    rows = rows.withColumn("both", bpe.round_trip("text", shared))
    for row in rows.collect():
        assert row["ids"] == expected[row["i"]].ids
        assert row["back"] == (TEXTS[row["i"]] or "")
        assert (row["both"]["ids"], row["both"]["decoded"]) == (row["ids"], row["back"])


def test_token_files_in_blocks_of_any_size(spark, tmp_path):
    # Made-up token ids; 9 ends a document.
    files = {"a": [1, 2, 9, 9, 3, 9], "b": [4] * 50 + [9, 5, 6], "c": [], "d": [9], "e": [7, 7]}
    for name, tokens in files.items():
        np.array(tokens, dtype="<u2").tofile(tmp_path / name)
    expected = {("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 1), ("b", 0, 0, 50), ("b", 1, 51, 2), ("d", 0, 0, 0), ("e", 0, 0, 2)}
    for block in (2, 7, 1 << 20):
        found = token_files.document_lengths(spark, str(tmp_path), 9, "<u2", block).collect()
        assert {(os.path.basename(r["file"]), *r[1:]) for r in found} == expected
        assert len(found) == len(expected)


def test_shards_grow_without_other_moves_and_slots_have_no_gaps(spark):
    rows = spark.range(4000).selectExpr("nullif(id, 0) as id", "id % 3 as __note")
    tree = sharding.grid(2, 2, 4)
    placed = rows.select("id", "__note", sharding.shard_of(tree, "id").alias("shard"), sharding.shard_of(sharding.grown(tree), "id").alias("grown"))
    found = sharding.with_slots(placed.union(placed.limit(5)), buckets=7).toPandas()
    assert len(found) == 4005
    moved = found[found["shard"] != found["grown"]]
    assert set(moved["grown"]) == {16} and 150 < len(moved) < 330
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
        assert 170 < len(shard) < 340


def test_shard_weights_decide_the_shares(spark):
    tree = [sharding.Shard("r", "k", 0, 1.0), sharding.Shard("r", "k", 1, 3.0), sharding.Shard("s", "k", 2, 4.0)]
    found = spark.range(8000).groupBy(sharding.shard_of(tree, "id").alias("shard")).count().collect()
    shares = {r["shard"]: r["count"] / 8000 for r in found}
    assert shares == {0: pytest.approx(0.125, abs=0.02), 1: pytest.approx(0.375, abs=0.02), 2: pytest.approx(0.5, abs=0.02)}


def test_visible_text_follows_the_layout():
    page = """<head><title>T</title><style>p{}</style></head><h1>A  title</h1><p>one<p>two <b>bold</b><br>line
    <ul><li>a<li>b<ol start=3><li>x</ol></ul><table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3
    <tr style="display: none"><td>no<td>no</table><div hidden>gone<table><tr><td>gone</table></div>5 &lt; 6"""
    assert visible_text(page) == (
        "A title\n\none\n\ntwo bold\nline\n\n- a\n- b\n\n  3. x\n\nName       Qty\nApple pie  3\n\n5 < 6"
    )


@pytest.mark.parametrize(
    ("attributes", "shown"),
    [
        ('title="A hidden gem"', True),
        ('class="menu hidden md:block"', True),
        ('style="overflow: hidden !important"', True),
        ('title="display: none"', True),
        ('data-hidden="1" aria-hidden=true', True),
        ('style="display: none; display: block"', True),
        ("style=\"background: url('a;display:none')\"", True),
        ("hidden", False),
        ('class="a"HIDDEN=""', False),
        ("style='color: red; Display : NONE'", False),
        ("style=display:none", False),
        ('style="display: none !important; display: block"', False),
        ('style="visibility: collapse"', False),
    ],
)
def test_only_attributes_that_hide_an_element_conceal_its_text(attributes, shown):
    assert visible_text(f"a <b {attributes}>b</b>") == ("a b" if shown else "a")


@pytest.mark.parametrize("page", ["", "<", "<a b='c>d", "</p></table>", "<td>x", "<!-- x", "<script>a", "<div>" * 5000])
def test_broken_pages_do_not_fail(page):
    assert isinstance(visible_text(page), str)


def test_pages_without_source_stay_null(spark):
    rows = spark.createDataFrame([(None,), ("<p>x",), ("",)], "page string")
    assert [r[0] for r in rows.select(shown_text("page")).collect()] == [None, "x", ""]
