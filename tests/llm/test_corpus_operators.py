"""Corpus-wide operators against brute force, on small made-up documents with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import decontamination, language_model, near_duplicates, nearest, quality, substrings

SCHEMA = "doc_id bigint, text string, row string, doc string, content int"
random.seed(5)
WORDS = ["".join(random.choices("abcdefgh", k=random.randint(2, 6))) for _ in range(900)]


def prose(words: int) -> list[str]:
    return [random.choice(WORDS) for _ in range(words)]


def table(spark, texts, ids=None):
    """Documents with further columns whose names the operators use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "r", "d", 1) for i, t in zip(ids, texts)], SCHEMA)


@pytest.mark.parametrize("most_runs", [500, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, most_runs):
    monkeypatch.setattr(substrings, "MOST_RUNS", most_runs)
    passage, other = prose(14), prose(11)
    texts = [" ".join(prose(20) + passage + prose(9)), "\n".join(prose(5) + passage), None, "", "one two"]
    texts += [" ".join(passage), " ".join(other + prose(3)), " ".join(prose(2) + other[:9]), " ".join(other + passage)]
    texts += [" ".join(prose(4) + passage[:k] + prose(4)) for k in (9, 10, 11, 13)] + ["so " * 300, "so " * 40, texts[0]]
    found = substrings.without_repeats(table(spark, texts), window=10, counts=True)
    assert found.columns == ["doc_id", "text", "row", "doc", "content", "n_words", "n_removed"]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, own in enumerate(words):
        for j in range(len(own) - 9):
            first.setdefault(tuple(own[j : j + 10]), i)
    for row in found.collect():
        own = words[row["doc_id"]]
        gone = {j + k for j in range(len(own) - 9) if first[tuple(own[j : j + 10])] < row["doc_id"] for k in range(10)}
        assert (row["text"] or "").split() == [w for j, w in enumerate(own) if j not in gone]
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))


def test_near_duplicates_are_classed_and_thinned(spark):
    base, second = prose(200), prose(150)
    edited = [base[:], base[:], second[:]]
    edited[0][20], edited[2][75] = "changed", "changed"
    edited[1][100:101] = ["two", "more"]
    texts = [" ".join(base), " ".join(prose(200)), " ".join(edited[0]), " ".join(edited[1]).upper() + "!", " ".join(second)]
    texts += [" ".join(edited[2]), None, "", "a b", "A, b.", "b a", " ".join(base[:60] + prose(140)), " ".join(base)]
    expected = [0, 1, 0, 0, 4, 4, 6, 6, 8, 8, 10, 11, 0]
    docs = table(spark, texts)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))


def test_near_duplicates_that_share_a_notice_with_many_texts(spark):
    own = random.Random(11)
    notice, texts = own.choices(WORDS, k=166), []
    for _ in range(150):
        first = notice + own.choices(WORDS, k=34)
        second = first[:]
        for place in own.sample(range(5, 195, 10), 4):
            second[place] = "changed"
        texts += [" ".join(first), " ".join(second)]
    found = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(300)}


def test_samples_keep_shingles_that_occur_once_when_another_repeats():
    once = np.arange(1, 40, dtype=np.uint64)
    repeated = np.concatenate((once, once[:5]))
    assert np.isin(near_duplicates._labelled(once), near_duplicates._labelled(repeated)).all()


def test_alignment_counts_the_longest_common_subsequence():
    for size in (0, 1, 7, 60):
        a, b = (np.array(random.choices(range(9), k=size + k)) for k in (0, 3))
        best = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert near_duplicates.aligned(a, b, len(a) + len(b)) == best[-1, -1]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200)]
    found = near_duplicates.connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    roots = {r["node"]: r["root"] for r in found}
    assert roots == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 130), 100)


def test_benchmark_items_are_found_when_reworded(spark):
    items = [prose(30) for _ in range(6)]
    reworded = items[1][:]
    reworded[4], reworded[17] = "other", "word"
    texts = [" ".join(prose(80)) for _ in range(40)] + [" ".join(prose(50) + items[0] + prose(40)), " ".join(prose(7) + reworded)]
    texts += [None, "", " ".join(items[2][:12] + prose(60)), " ".join(items[3]).upper()]
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (7, None), (None, "x")], "item_id bigint, text string")
    docs = table(spark, texts)
    leaks = decontamination.detector(docs, benchmark).leaks("text")
    found = {(r[0], r[1]) for r in docs.select("doc_id", F.inline(leaks)).collect()}
    assert found == {(40, 0), (41, 1), (45, 3)}


def test_benchmark_items_match_in_any_letter_case(spark):
    item = " ".join(prose(30)) + ". Ñandú Élan Übung Жук."
    texts = [" ".join(prose(80)) for _ in range(40)] + [" ".join(prose(20)) + " " + t for t in (item, item.upper(), item.lower())]
    docs, benchmark = table(spark, texts), spark.createDataFrame([(1, item)], "item_id bigint, text string")
    leaks = decontamination.detector(docs, benchmark).leaks("text")
    assert {r[0] for r in docs.select("doc_id", F.inline(leaks)).collect()} == {40, 41, 42}


def test_quality_needs_no_labels(spark):
    # Made-up junk and insults.
    good = [" ".join(prose(60)) for _ in range(150)] + [None, "", "short text"]
    bad = [" ".join(w + "***" for w in prose(60)) for _ in range(15)] + [" ".join(prose(60)).upper() + "!" * 40 for _ in range(15)]
    bad += [" ".join([*prose(30), "you", "stupid", "idiot", *prose(20)]) for _ in range(15)]
    kept = {r["doc_id"] for r in quality.good_documents(table(spark, good + bad)).collect()}
    assert kept == set(range(len(good)))


def test_nearest_vectors_match_brute_force(spark):
    numbers = np.random.default_rng(2)
    vectors = numbers.standard_normal((600, 12)).round(3)
    vectors[100:140] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [math.nan] * 12), (903, [None] * 12), (904, []), (None, [1.0] * 12), (905, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest.nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == [1, 2, 3, 4, 5]
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(600), -scores.round(12)))[:5]
        hits += len(set(best) & set(part["vec_id"]))
        assert part["score"].tolist() == pytest.approx(scores[part["vec_id"]].tolist())
    assert found["query_id"].nunique() == 30 and hits >= 0.9 * 150


def test_words_get_vectors_of_their_own_for_what_follows_them():
    draw = np.random.default_rng(2)
    units = draw.integers(0, 40, (language_model.UNITS, language_model.UNITS)) * (draw.random((language_model.UNITS, 1)) < 0.2)
    model = language_model.fit(units.astype(float), rounds=30)
    counts = np.zeros((3, language_model.UNITS), np.float32)
    counts[0, 5], counts[1, 5] = 400, 3
    start = model.before[[800, 800, 800]]
    found = language_model.own_vectors(counts, start, model)
    chances = np.exp(found @ model.after.T + model.constant - model.log_totals(found)[:, None])
    assert chances.sum(axis=1) == pytest.approx(np.ones(3), abs=1e-4)
    # The more often a unit follows a word, the likelier it is there; a word without counts stays as its unit is.
    assert chances[0, 5] > chances[1, 5] > chances[2, 5]
    assert found[2] == pytest.approx(start[2])


def test_language_model_counts_exactly_and_beats_word_frequencies(spark):
    # Two made-up languages: the word before tells which one goes on.
    texts = [" ".join(random.choices(WORDS[half * 40 : half * 40 + 40], k=60)) for half in (0, 1) for _ in range(60)]
    texts += [None, "", "never Seen", "NEVER seen"]
    docs = table(spark, texts)
    training = docs.where("doc_id % 7 != 2")
    found = {r["doc_id"]: r for r in language_model.scores(docs, training).collect()}
    words = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 7 != 2 for w in own)
    total = sum(counts.values())
    for i, own in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] <= 0
    held_out = [found[i] for i in range(120) if i % 7 == 2]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert substrings.without_repeats(docs).isEmpty()
    assert near_duplicates.near_duplicate_classes(docs).isEmpty() and near_duplicates.one_of_each(docs).isEmpty()
    assert quality.good_documents(docs).isEmpty()
    assert docs.select(decontamination.detector(docs, benchmark).leaks("text")).isEmpty()
    assert language_model.scores(docs, docs).isEmpty()
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert nearest.nearest(vectors, vectors).isEmpty()
