"""Ranked search for the terms of given items in all documents, by exact search in ball trees.

A document is a sparse vector with one number for each search term it holds, and an item
scores the inner product of its term weights with it.  All numbers are whole, so scores are
exact and the same on every machine.

Each task puts its documents into ball trees: nested groups with a centre and a radius.
The best score within a group is at most the centre's score plus the radius times the
length of the item's vector, rounded up.  Groups are opened in order of that bound, until it
falls below the worst score that an item still keeps.  Only groups opened to the last have
their documents scored.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.llm.tables import documents, whole_text
from millstream.session import run_folder

TOP = 50
# Items searched at a time, documents a tree and documents in its smallest groups.
ITEMS = 256
TREE = 2048
LEAF = 64
# About as many documents are searched first, so that all tasks start with scores to beat.
FIRST_DOCS = 16_384

# Letters A to Z become small, other ASCII characters but letters and digits become blanks.
_TERM_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else ord(" ") for b in range(256)
)
COUNTED = "doc_id long, n_terms long, terms array<int>, counts array<int>"
FOUND = "item_id long, doc_id long, score long"


def terms_of(text: str) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII; only A to Z in lower case."""
    return text.encode().translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``n_terms`` of every row, and the numbers and counts of its terms in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            n_terms, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(words)
                held = known.keys() & found.keys()
                n_terms.append(len(words))
                terms.append(np.fromiter(map(known.__getitem__, held), np.int32, len(held)))
                counts.append(np.fromiter(map(found.__getitem__, held), np.int32, len(held)))
            columns = [batch.column(0), pa.array(n_terms, pa.int64()), *(pa.array(c, pa.list_(pa.int32())) for c in (terms, counts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(counted, COUNTED)


class BallTree:
    """Nested groups of sparse vectors, given as (row, column, value) triples.

    ``scale`` stretches each dimension before distances are taken.
    """

    def __init__(self, rows: int, row: np.ndarray, column: np.ndarray, value: np.ndarray, scale: np.ndarray):
        self.width, self.place = len(scale), np.zeros(rows, np.int64)
        self.centres, self.radii, self.kids, self.leaves = [], [], [], []
        stretched = value * scale[column]
        self.squares = np.bincount(row, stretched**2, minlength=rows)
        self._grow(np.arange(rows), row, column, value, stretched)
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _distances(self, members, row, column, stretched, point) -> np.ndarray:
        """Distances to ``point``, rounded up by more than the sums can be off."""
        square = float(point @ point)
        inner = np.bincount(row, stretched * point[column], minlength=len(self.squares))[members]
        far = self.squares[members] - 2 * inner + square
        return np.sqrt(np.maximum(far, 0) + 1e-10 * (self.squares[members] + square))

    def _grow(self, members, row, column, value, stretched) -> int:
        centre = np.bincount(column, stretched, minlength=self.width) / len(members)
        away = self._distances(members, row, column, stretched, centre)
        node = len(self.centres)
        self.centres.append(centre)
        self.radii.append(away.max())
        self.kids.append(())
        self.leaves.append(None)
        if len(members) <= LEAF:
            self.leaves[node] = self._leaf(members, row, column, value)
            return node
        # Two members far from each other; each half is nearer to its own.
        sides = []
        for _ in range(2):
            of_pole = row == members[int(np.argmax(away))]
            pole = np.bincount(column[of_pole], stretched[of_pole], minlength=self.width)
            away = self._distances(members, row, column, stretched, pole)
            sides.append(away)
        order = np.argsort(sides[0] - sides[1], kind="stable")
        first = np.zeros(len(self.squares), bool)
        first[members[order[: len(members) // 2]]] = True
        kids = []
        for side in (first, ~first):
            held = side[row]
            kids.append(self._grow(members[side[members]], row[held], column[held], value[held], stretched[held]))
        self.kids[node] = tuple(kids)
        return node

    def _leaf(self, members, row, column, value) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The members, where each dimension stands in their table, and the table; row 0 is for missing ones."""
        used, at = np.unique(column, return_inverse=True)
        where = np.zeros(self.width, np.int32)
        where[used] = np.arange(1, len(used) + 1)
        self.place[members] = np.arange(len(members))
        table = np.zeros((len(used) + 1, len(members)), np.int64)
        table[at + 1, self.place[row]] = value
        return members, where, table


class Search:
    """Items to be ranked, with the weights of their terms and the least score of interest."""

    def __init__(self, items: dict[int, np.ndarray], weights: np.ndarray, n_docs: int, n_all_terms: int, top: int):
        self.items, self.weights, self.top = items, weights, top
        self.n_docs, self.n_all_terms = n_docs, n_all_terms
        self.least = dict.fromkeys(items, 1)

    def impacts(self, n_terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How much each count of a term adds for a weight of 1; less in longer documents."""
        length = 50 + 50 * n_terms * self.n_docs // self.n_all_terms
        return 1_000_000_000 * counts // (1000 * counts + 20 * length)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each item's best documents among these rows."""
        scale = np.sqrt(self.weights)
        queries = np.zeros((len(self.items), len(self.weights)))
        for k, terms in enumerate(self.items.values()):
            queries[k, terms] = scale[terms]
        norms = np.linalg.norm(queries, axis=1)
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in self.items}
        least = dict(self.least)
        for batch in batches:
            for part in (batch.slice(k, TREE) for k in range(0, len(batch), TREE)):
                ids = part.column(0).to_numpy()
                sizes = part.column(2).value_lengths().to_numpy()
                row = np.repeat(np.arange(len(part)), sizes)
                column = part.column(2).flatten().to_numpy()
                counts = part.column(3).flatten().to_numpy().astype(np.int64)
                tree = BallTree(len(part), row, column, self.impacts(part.column(1).to_numpy()[row], counts), scale)
                bounds = (queries @ tree.centres.T + norms[:, None] * tree.radii) * (1 + 1e-9) + 1
                for item, bound in zip(self.items, bounds, strict=True):
                    self._visit(tree, bound, item, ids, best, least)
        columns = [np.repeat(list(best), [len(found[0]) for found in best.values()]).astype(np.int64)]
        columns += [np.concatenate([found[k] for found in best.values()] or [np.empty(0, np.int64)]) for k in range(2)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])

    def _visit(self, tree: BallTree, bound: np.ndarray, item: int, ids: np.ndarray, best: dict, least: dict) -> None:
        terms, waiting = self.items[item], [(-bound[0], 0)]
        weights = self.weights[terms]
        while waiting and -waiting[0][0] >= least[item]:
            node = heapq.heappop(waiting)[1]
            for kid in tree.kids[node]:
                heapq.heappush(waiting, (-bound[kid], kid))
            if tree.leaves[node] is None:
                continue
            members, where, table = tree.leaves[node]
            scores = weights @ table[where[terms]]
            good = scores >= least[item]
            if good.any():
                found = np.r_[best[item][0], ids[members[good]]], np.r_[best[item][1], scores[good]]
                order = np.lexsort((found[0], -found[1]))[: self.top]
                best[item] = found[0][order], found[1][order]
                if len(order) == self.top:
                    least[item] = int(best[item][1][-1])


def ranked(found: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each item by ``rank``; first within parts of an item, then over all."""
    best = [F.desc("score"), F.asc("doc_id")]
    parts = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*best)
    found = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    whole = Window.partitionBy("item_id").orderBy(*best)
    return found.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``.  Rare terms weigh more, and repeats in a document
    add less and less.  Documents that share no term with an item aren't returned for it.
    Equal scores go by ascending ``doc_id``.

    NULL texts have no terms.  Items with the same id are one item with the terms of all;
    those without an id are left out.  Documents without an id count for the weights, but
    aren't returned.  Rows with the same ``doc_id`` are ranked one by one.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lexical_search")
    items = items.where("item_id IS NOT NULL").select("item_id", whole_text().alias("text"))
    blocks, results = -(-items.select("item_id").distinct().count() // ITEMS), []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        terms = {}
        for item, text in zip(chosen["item_id"].to_pylist(), chosen["text"].to_pylist(), strict=True):
            terms.setdefault(item, set()).update(terms_of(text))
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*terms.values())))}
        if not vocabulary:
            continue
        count_terms(docs, vocabulary).write.parquet(f"{folder}/{block}")
        counted = spark.read.parquet(f"{folder}/{block}")
        n_docs, n_all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        holding = np.zeros(len(vocabulary))
        per_term = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holding[per_term["term"].to_numpy()] = per_term["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding], np.int64)
        numbered = {item: np.array([vocabulary[term] for term in held], np.int64) for item, held in terms.items() if held}
        wanted = Search(numbered, weights, n_docs, n_all_terms or 1, top)
        holders = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
        # The worst score of a full list over some documents is one that all others have to reach.
        some = holders.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n_docs // FIRST_DOCS))) == 0)
        first = ranked(some.mapInArrow(wanted, FOUND), top).where(F.col("rank") == top).toArrow()
        wanted.least |= dict(zip(first["item_id"].to_pylist(), first["score"].to_pylist(), strict=True))
        results.append(ranked(holders.mapInArrow(wanted, FOUND), top))
    out = spark.createDataFrame([], f"{FOUND}, rank int")
    for result in results:
        out = out.unionByName(result)
    return out.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents nearest to each item of the ``benchmark`` table, to find what leaked into the corpus."""
    return search(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
