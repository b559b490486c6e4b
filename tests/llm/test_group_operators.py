"""Source divergence, language labels and conversation tries against plain versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import divergence, language, prefix_tree

random.seed(9)
DOCS = "doc_id bigint, text string, lang string, source string, term string, block int"


def plain_divergences(docs, least_docs=3, top=200):
    """The definition, term by term."""
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    found = set()
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least_docs]
        counts = {s: c for (g, s), c in groups.items() if g == lang} | {None: sum((c for (g, _), c in groups.items() if g == lang), Counter())}
        totals = {s: sum(c[t] for t in kept) + len(kept) for s, c in counts.items()}
        share = {s: {t: 1 + 10**9 * (c[t] + 1) // totals[s] for t in kept} for s, c in counts.items()}
        for s in counts.keys() - {None}:
            pairs = [(sum((share[s][t] - q) ** 2 // q for t, q in share[o].items()), o) for o in counts.keys() - {None, s}]
            terms = [((share[s][t] - q) ** 2 // q, t) for t, q in share[None].items() if counts[s][t] and share[s][t] > q]
            for part, rows in (("pair", pairs), ("term", terms)):
                ordered = sorted(rows, key=lambda r: (-r[0], r[1].encode()))[: None if part == "pair" else top]
                found |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return found


@pytest.mark.parametrize("block_rows, tile", [(200_000, 64), (40, 2)])
def test_divergences_match_the_definition(spark, monkeypatch, block_rows, tile):
    monkeypatch.setattr(divergence, "TILE", tile)
    words = ["the", "The", "été", "ÉTÉ", "naïve", "don't", "x1y", "日本", "a-b", "Z"] + ["w" * k for k in range(1, 25)]
    docs = [
        (" ".join(random.choices(words, k=random.randint(0, 40))), random.choice(["en", "en", "fr", None]), random.choice(["a", "b", "ç", "d", "e", None]))
        for _ in range(160)
    ]
    docs += [(None, "en", "silent"), ("only once here", "xx", "a"), ("", "xx", "b"), ("same " * 900, "en", "a"), ("12 34", None, None)]
    table = spark.createDataFrame([(i, *d, "t", 1) for i, d in enumerate(docs)], DOCS)
    found = divergence.divergences(table, top=9, block_rows=block_rows).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_divergences(docs, top=9)
    assert divergence.divergences(table.limit(0)).isEmpty()


def test_shares_and_costs_stay_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**12, 9 * 10**14]), 10**15 + 3
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_slopes_match_small_changes_of_the_weights():
    random_numbers = np.random.default_rng(0)
    network = language._untrained(3, random_numbers)
    symbols, languages = random_numbers.integers(0, 256, (7, 5)), np.array([0, 1, 2, 1, 0])
    symbols[5:, 2] = language.FILL
    for weights, slope in zip(language._flat(network), language.slopes(network, symbols, languages)[1]):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, losses = weights[place], []
        for change in (0.01, -0.01):
            weights[place] = before + change
            losses.append(language.slopes(network, symbols, languages)[0])
        weights[place] = before
        assert slope[place] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02)


def test_languages_of_texts_left_out_of_training(spark):
    # Two made-up languages, told apart by their syllables only.
    syllables = {"xa": ["ka", "ro", "min", "ta"], "xb": ["sch", "ück", "ent", "ol"]}
    rows = []
    for i in range(400):
        name = random.choice(["xa", "xb"])
        words = ["".join(random.choices(syllables[name], k=3)) for _ in range(random.randint(5, 60))]
        rows.append((i, " ".join(words), name, "s", "t", 1))
    rows += [(400, None, "xa", "s", "t", 1), (401, "", "xa", "s", "t", 1), (402, "12 %!", "xb", "s", "t", 1), (403, "karo ta " * 30_000, None, "s", "t", 1)]
    table = spark.createDataFrame(rows, DOCS)
    told = language.recognizer(table.where("doc_id % 4 != 2").select("text", "lang"))
    found = {r["doc_id"]: r["found"] for r in table.select("doc_id", told("text").alias("found")).collect()}
    assert all(tuple(found[i]) == ("und", 0.0) for i in (400, 401, 402)) and found[403]["lang"] == "xa"
    held_out = [r for r in rows[:400] if r[0] % 4 == 2]
    assert sum(found[r[0]]["lang"] == r[2] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= f["score"] <= 1 for f in found.values())


def test_texts_of_any_length_are_read_alike():
    network = language._untrained(2, np.random.default_rng(1))
    texts = ["a", "é" * 64, None, "", "b" * 128, "word " * 100]
    together = language.probabilities(network, pa.array(texts))
    for text, found in zip(texts, together):
        assert found == pytest.approx(language.probabilities(network, pa.array([text], pa.string()))[0], abs=1e-5)
        assert found.sum() == pytest.approx(1 if text else 0)


def test_nothing_labelled_leaves_all_languages_unknown(spark):
    table = spark.createDataFrame([(1, "some text", None, "s", "t", 1)], DOCS)
    told = language.recognizer(table.select("text", "lang"))
    assert table.select(F.col("doc_id"), told("text")["lang"].alias("lang")).first()["lang"] == "und"


def plain_tree(turns):
    """Every node by its definition, from rows (conv_id, turn, role, text)."""
    own = defaultdict(list)
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        own[conv_id].append((role or "", text or ""))
    members, ended = defaultdict(set), defaultdict(list)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 4
        built = (*own.get(c - c % 20, [])[:h], *own[c][h:])
        ended[built].append(c)
        for depth in range(len(built) + 1):
            members[built[:depth]].add(c)
    children = Counter(node[:-1] for node in members if node)

    def words(node):
        return len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ids = ",".join(map(str, sorted(ended[node])))
        found.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                children[node],
                sum(not children[n] for n in below),
                sum((len(members[n]) - 1) * words(n) for n in below),
                hashlib.sha256(ids.encode()).hexdigest(),
            )
        )
    return sorted(found, key=str)


TURNS = "conv_id bigint, turn bigint, role string, text string, key string, parent int"


@pytest.mark.parametrize("trie_turns, pack", [(1_000_000, 1 << 16), (3, 10)])
def test_conversation_tree_matches_the_definition(spark, monkeypatch, trie_turns, pack):
    monkeypatch.setattr(prefix_tree, "TRIE_TURNS", trie_turns)
    monkeypatch.setattr(prefix_tree, "PACK", pack)
    # Made-up turns, few enough that many conversations begin alike.
    turns = [
        (c, t, random.choice(["user", "user", None]), random.choice(["one", "two words", "", None]))
        for c in range(0, 130)
        if c not in (40, 41)
        for t in [None, *range(random.randint(0, 9))][random.randint(0, 1) :]
    ]
    turns += [(c, t, "user", "all the same") for c in range(200, 300) for t in range(5)]
    table = spark.createDataFrame([(*t, "k", 1) for t in turns], TURNS)
    found = prefix_tree.tree(prefix_tree.with_shared_openings(prefix_tree.conversation_turns(table)))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_tree(turns)
    assert prefix_tree.tree(prefix_tree.conversation_turns(table.limit(0))).isEmpty()


def test_conversations_leave_the_trie_where_no_other_goes_on():
    trie, held = prefix_tree.Trie(), []
    for conv_id in range(400):
        letters = "".join(random.choices("ab", weights=[9, 1], k=random.randint(0, 40)))
        keys = [letters[:d].encode() for d in range(len(letters) + 1)]
        common = max((len(keys) - 1 if other.startswith(letters) else next(i for i, c in enumerate(letters) if other[i : i + 1] != c) for other in held), default=0)
        assert trie.exit(keys)[1] == common
        trie.insert(conv_id, keys, [1] * len(keys))
        held.append(letters)
    begun = Counter(letters[:d] for letters in held for d in range(len(letters) + 1))
    assert {row[0].decode(): row[-1] for row in trie.expanded()} == begun
