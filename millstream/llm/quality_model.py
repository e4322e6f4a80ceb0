"""Quality classifier: gradient-boosted trees over statistics of each document.

Python workers turn each text into a short row of statistics.  The trees are fitted
on a bounded sample of labelled rows: values are binned once, so a split is chosen
from histograms of gradients.  The fitted trees are flattened into three arrays, and a
whole batch of documents walks down a tree with one numpy step per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import documents, held_out, labelled_sample, labels, whole_text

# Labelled documents that the trees learn from, at most.
TRAINING_ROWS = 20_000
TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.2
MIN_GOOD = 0.3

BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".?",
    "shout": b"!",
    "pause": b",;:-'\"()",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "foreign": bytes(range(128, 256)),
}
STATISTICS = ["log_words", "word_length", "distinct_words", "repeated_next", "distinct_lines", "line_words", *BYTE_KINDS]


def statistics(text: str) -> list[float]:
    """The numbers in ``STATISTICS`` for one text; all are 0 for a text without words."""
    octets = text.encode()
    words = octets.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in octets.split(b"\n") if line]
    counts = np.bincount(np.frombuffer(octets, np.uint8), minlength=256)
    size = len(octets)
    return [
        float(np.log(len(words))),
        sum(map(len, words)) / len(words),
        len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        *(counts[list(kind)].sum() / size for kind in BYTE_KINDS.values()),
    ]


class Trees(NamedTuple):
    """Complete binary trees; node n of a tree has the children 2n + 1 and 2n + 2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        depth = self.leaf.shape[1].bit_length() - 1 if self.leaf.size else 0
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, label: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boost trees on the logistic loss.  Without both labels present, scores are constant."""
    share = (label.sum() + 1) / (len(label) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(label)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], axis=1)
    total, fitted = np.full(len(rows), base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = label - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            cut = np.full(count, BINS)
            for k, edge in enumerate(edges):
                cell = (node - first) * BINS + binned[:, k]
                g = np.bincount(cell, gradient, count * BINS).reshape(count, BINS).cumsum(axis=1)
                h = np.bincount(cell, weight, count * BINS).reshape(count, BINS).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gain = np.where((h > 1) & (all_h - h > 1), gain, 0)[:, : len(edge)]
                if gain.size:
                    at = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(count), at] > best)
                    best[better] = gain[better, at[better]]
                    cut[better] = at[better]
                    feature[first + better] = k
                    threshold[first + better] = edge[at[better]]
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[node]] > cut[node - first])
        leaf_of = node - inner
        g, h = (np.bincount(leaf_of, v, inner + 1) for v in (gradient, weight))
        leaf = RATE * g / (h + 1)
        total += leaf[leaf_of]
        fitted.append((feature, threshold, leaf))
    return Trees(base, *(np.stack(part) for part in zip(*fitted, strict=True)))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on at most ``max_rows`` labelled documents outside the held-out fold."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["label", "row"])

    sample = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(labelled_sample(labels, "quality", max_rows)), "doc_id")
        .select("label", "text")
        .mapInArrow(measured, "label int, row array<double>")
        .toPandas()
    )
    rows = np.array(sample["row"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit(rows, sample["label"].to_numpy(float))


def score_documents(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better) of every row; NULL texts count as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(text.as_py()) for text in batch.column(1)], float)
            score = model.score(rows.reshape(-1, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(scored, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Trees, least: float = MIN_GOOD) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with their own columns."""
    place = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(text.as_py() or "") for text in batch.column(place)], float)
            yield batch.filter(pa.array(model.score(rows.reshape(-1, len(STATISTICS))) >= least))

    return docs.mapInArrow(kept, docs.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of the corpus by trees learnt from its quality labels."""
    docs = documents(spark, tables)
    scores = score_documents(docs, train(docs, labels(spark, tables)))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_GOOD).cast("int").alias("predicted")
    )
