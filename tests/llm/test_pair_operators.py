"""Joins and searches over documents and vectors, each against a plain version over all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from millstream.llm import hard_negatives, lexical_search, shingle_join


def small_letters(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# Documents linked by shared shingles


def plain_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", small_letters(text))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def plain_components(rows: list[tuple]) -> list[tuple]:
    """(doc_id, n_shingles, component_id) of rows with distinct ids, by comparing all pairs."""
    sets, root = {i: plain_set(text) for i, text in rows}, {i: i for i, _ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return sorted((i, len(sets[i]), root[i]) for i, _ in rows)


@pytest.fixture(scope="module")
def edited(spark):
    """Made-up texts: edited copies of a few, among them chains of edits, beside the odd ones."""
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "four words are few", "Four words are few", "one two three four five"]
    for length in (30, 70, 300, 1100):
        words = [rng.choice("abcdefghijklmnop") + str(rng.randrange(300)) for _ in range(length)]
        for _ in range(25):
            if rng.random() < 0.3:
                texts.append(" ".join(words))
            copy = list(words)
            for _ in range(rng.randrange(1, 2 + length // 40)):
                copy[rng.randrange(length)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy) + " tail" * rng.randrange(3))
            if rng.random() < 0.3:
                words = copy
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows


def test_overlaps_equal_comparison_of_all_pairs(spark, edited):
    docs = spark.createDataFrame([(*row, 1) for row in edited], "doc_id long, text string, node int").repartition(3)
    found = shingle_join.near_duplicates(docs).collect()
    expected = plain_components(edited)
    assert sorted(map(tuple, found)) == expected
    assert len({c for _, _, c in expected}) < len(expected) - 20


def test_overlaps_of_crowded_groups_are_the_same(spark, edited, monkeypatch):
    monkeypatch.setattr(shingle_join, "GROUP_ROWS", 7)
    docs = spark.createDataFrame(edited, "doc_id long, text string")
    assert sorted(map(tuple, shingle_join.near_duplicates(docs).collect())) == plain_components(edited)


def test_overlaps_of_odd_rows(docs, nothing):
    found = {row.doc_id: row for row in shingle_join.near_duplicates(docs).collect()}
    assert found[0].component_id == found[10].component_id == 0
    assert (found[20].n_shingles, found[20].component_id) == (0, 20)
    assert found[None].component_id is None
    assert shingle_join.near_duplicates(nothing).collect() == []


def test_tiles_skip_other_sizes_and_bitmaps_never_lose_a_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 400, np.int64).astype(np.uint64)
    sets = [np.unique(np.r_[base[: 400 - k], rng.integers(0, 2**63, k // 2).astype(np.uint64)]) for k in range(0, 300, 7)]
    sets.sort(key=len)
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.array([np.frombuffer(shingle_join.bitmap_of(s, 512), np.uint64) for s in sets])
    _, *pairs = shingle_join.near_pairs(sizes[None], np.arange(len(sets))[None], bitmaps[None], 80, "all")
    found = {tuple(sorted(p)) for p in np.array(pairs).T.tolist()}
    near = {
        (a, b)
        for a in range(len(sets))
        for b in range(a + 1, len(sets))
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
    }
    assert near and near <= found
    assert len(found) < len(sets) * (len(sets) - 1) // 2


# Ranked search for the terms of items


def plain_ranking(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(i, Counter(term.findall(small_letters(text)))) for i, text in docs]
    n_docs, n_terms = sum(map(bool, (c for _, c in counts))), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, count in counts:
            length = 50 + 50 * count.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * length))
                for t in set(term.findall(small_letters(text)))
                if t in count
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def searched():
    """Made-up documents of frequent and rare words, with repeated ones and odd ones."""
    rng = random.Random(11)
    words = [f"w{int(rng.expovariate(0.02))}" for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(600)]
    texts += [texts[3]] * 40 + [None, "", "...", "W1, w1; É É w2" * 500]
    items = [(k, " ".join(rng.choices(words, k=8))) for k in range(20)] + [(90, None), (91, "É"), (92, "unheard of"), (93, texts[3])]
    return list(enumerate(texts)), items


def test_search_equals_scoring_every_document(spark, searched, monkeypatch):
    docs, items = searched
    monkeypatch.setattr(lexical_search, "TREE", 150)
    monkeypatch.setattr(lexical_search, "LEAF", 8)
    monkeypatch.setattr(lexical_search, "ITEMS", 9)
    monkeypatch.setattr(lexical_search, "FIRST_DOCS", 200)
    docs_table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    found = lexical_search.search(docs_table, spark.createDataFrame(items, "item_id long, text string"), top=15)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 15)


def test_search_leaves_groups_closed_that_cannot_matter():
    """Documents far from an item must not be scored once better ones are known."""
    rng = np.random.default_rng(1)
    row = np.repeat(np.arange(512), 5)
    column = (row // 64) * 10 + np.tile(np.arange(5), 512)  # eight kinds of documents without common terms
    value = rng.integers(900, 1000, len(row))
    tree = lexical_search.BallTree(512, row, column, value, np.ones(80))
    search = lexical_search.Search({7: np.arange(5)}, np.ones(80, np.int64), 512, 2560, 3)
    opened = []
    tree.leaves = [leaf and _Noted(leaf, opened) for leaf in tree.leaves]
    query = np.zeros(80)
    query[:5] = 1
    bound = tree.centres @ query + np.linalg.norm(query) * tree.radii
    best, least = {7: (np.empty(0, np.int64), np.empty(0, np.int64))}, {7: 1}
    search._visit(tree, bound, 7, np.arange(512), best, least)
    scores = np.bincount(row, value * (column < 5))
    assert sorted(best[7][1]) == sorted(scores)[-3:]
    assert 0 < len(opened) <= sum(leaf is not None for leaf in tree.leaves) // 2


class _Noted(tuple):
    """A leaf that notes when it is opened."""

    def __new__(cls, leaf, opened):
        self = super().__new__(cls, leaf)
        self.opened = opened
        return self

    def __iter__(self):
        self.opened.append(1)
        return super().__iter__()


def test_search_of_odd_rows(spark, docs, nothing):
    items = spark.createDataFrame([(1, "Press runs"), (1, "über"), (None, "press"), (2, None)], "item_id long, text string")
    found = lexical_search.search(docs, items).collect()
    assert {row.item_id for row in found} == {1}
    assert [row.doc_id for row in sorted(found, key=lambda r: r.rank)][:2] == [0, 10]
    assert lexical_search.search(nothing, items).collect() == []
    assert lexical_search.search(docs, items.where("false")).collect() == []


# Hard negatives


def plain_negatives(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    vectors = {i: [math.floor(256 * x) for x in v] for i, _, v in rows}
    out = []
    for a, label, _ in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(map(int.__mul__, vectors[a], vectors[i])), i, other) for i, other, _ in rows if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(s, i) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(a, positive, k, i, -score, -s) for k, (s, i) in enumerate(inside[:10], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with ties, a vector that many rows share and missing parts."""
    rng = random.Random(2)
    rows = [(i, rng.randrange(3), [rng.gauss(0, 0.3) for _ in range(20)]) for i in range(700)]
    rows += [(1000 + i, i % 3, rows[5][2]) for i in range(150)]
    rows += [(2000, None, rows[1][2]), (2001, 1, None), (2002, 1, [None] * 20), (2003, 1, [float("nan")] * 20)]
    return rows + [(2004, 2, [float("inf")] + [0.0] * 19), (2005, 2, [0.0] * 20), (2006, 0, [-1.0] * 20)]


def test_negatives_equal_scoring_every_row(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "ROWS", 128)
    table = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, label int, embedding array<float>, rank int").repartition(4)
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 20 = 5 OR vec_id > 1998")).collect()
    as_floats = [(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in vectors]
    expected = plain_negatives(as_floats, {i for i, _, _ in vectors if i % 20 == 5 or i > 1998})
    assert len(expected) > 500
    assert sorted(map(tuple, found)) == expected


def test_threshold_join_omits_ends_and_finds_every_pair():
    rng = np.random.default_rng(8)
    rows = np.floor(rng.normal(0, 60, (500, 40)) * np.r_[np.full(32, 1.2), np.full(8, 0.1)])
    anchors, least = rows[:30], np.full(30, 60_000)
    a, r, score = hard_negatives.threshold_join(anchors, rows, least)
    exact = (anchors @ rows.T).astype(int)
    assert sorted(zip(a, r, score, strict=True)) == [(*at, exact[tuple(at)]) for at in np.argwhere(exact >= 60_000)]
    # The ends of the vectors are too short to matter at this threshold.
    rest = hard_negatives.norms_from(rows)
    assert (rest[:, -2] < 60_000 / np.linalg.norm(anchors, axis=1).max()).all()


def test_negatives_without_rows(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(table.where("false"), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.where("false")).count() == 0
