"""Hard negatives for contrastive training: near rows of another label, in windows below each positive.

For each anchor row and each of its nearest rows of the same label (its positives), the
nearest rows of other labels are wanted whose score lies within given shares of the
positive's score.  Scores are inner products of vectors of whole numbers, so they are exact.

The search is a join of anchors and rows at a threshold, run over all rows:

* A chunk of rows is an inverted index, one list a dimension.  Dimensions at a row's end
  whose norm is too small to lift any score to the threshold are left out.
* Partial scores are summed list by list.  Pairs that can't reach their threshold with the
  norms of what remains are dropped; the others are scored exactly.
* Thresholds start where a window should be full and go down, slice by slice, for the
  windows that are not, until they are full or their lower end is reached.

Anchors are taken in blocks of a fixed size, which is all that the driver ever holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.session import run_folder

SCALE = 256
# Larger components count as this one, so scores stay below 2^63.
LARGEST = 1 << 24
ANCHORS = 4096
ROWS = 1024
# Dimensions that are summed at a time.
LISTS = 8
# Rows expected in the first slice of a window, for each row wanted; later slices hold more.
FIRST_SLICE = 4
NEXT_SLICE = 8
NEVER = 1 << 62

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows in which nothing is missing or infinite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    )


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers; short ones end in zeros, long ones are cut."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out, kept = np.zeros((len(lengths), width)), place < width
    out[row[kept], place[kept]] = np.clip(np.floor(SCALE * values[kept]), -LARGEST, LARGEST)
    return out


def norms_from(vectors: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from every ``LISTS``-th dimension on, then 0."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], LISTS), axis=1)
    rest = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(rest, ((0, 0), (0, 1))))


def threshold_join(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair (anchor, row) whose score reaches the anchor's ``least``, and the score."""
    anchor_rest, row_rest = norms_from(anchors), norms_from(rows)
    # Rounded up a little, so no bound is ever below the true score.
    anchor_rest *= 1 + 1e-9
    needed = (least / np.maximum(anchor_rest[:, 0], 1e-9)).min(initial=np.inf)
    listed = (row_rest >= max(needed, 0)).sum(axis=1)  # leading lists that hold the row
    order = np.argsort(-listed, kind="stable")
    rows, row_rest, listed = rows[order], row_rest[order], np.minimum(listed[order], row_rest.shape[1] - 1)
    partial = np.zeros((len(anchors), len(rows)))
    for k in range(int(listed.max(initial=0))):
        length, dims = int(np.searchsorted(-listed, -k, side="left")), slice(k * LISTS, (k + 1) * LISTS)
        partial[:, :length] += anchors[:, dims] @ rows[:length, dims].T
    # Rows that left the lists together have the same dimensions to come.
    for k in np.unique(listed):
        left = listed == k
        partial[:, left] += anchor_rest[:, k, None] * row_rest[None, left, k]
    a, r = np.nonzero(partial >= least[:, None] - 0.5)
    scores = np.empty(len(a), np.int64)
    anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
    for part in range(0, len(a), 1 << 16):
        at = slice(part, part + (1 << 16))
        scores[at] = np.einsum("ij,ij->i", anchors[a[at]], rows[r[at]])
    near = scores >= least[a]
    return a[near], order[r[near]], scores[near]


class Windows:
    """What is wanted for a block of anchors: for each window the next rows with scores in [low, high]."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool, wanted: int):
        self.ids, self.labels, self.vectors, self.same_label, self.wanted = ids, labels, vectors, same_label, wanted

    def over(self, anchor: np.ndarray, positive: np.ndarray, score: np.ndarray, floor: np.ndarray, high: np.ndarray):
        """Set the windows; ``anchor`` holds places in the block, in ascending order."""
        self.anchor, self.positive, self.score, self.floor, self.high = anchor, positive, score, floor, high
        self.missing, self.low = np.full(len(anchor), self.wanted), high + 1
        return self

    def take(self, kept: np.ndarray) -> None:
        for name in ("anchor", "positive", "score", "floor", "high", "missing", "low"):
            setattr(self, name, getattr(self, name)[kept])

    def lower(self, rows: int, spread: float, slice_rows: int) -> None:
        """Lower each window's threshold to where ``slice_rows`` more rows are expected for each one wanted."""
        normal, norms = NormalDist(), np.linalg.norm(self.vectors, axis=1)[self.anchor]
        for k, sigma in enumerate(np.maximum(norms * spread, 1e-9)):
            share = normal.cdf(-min(float(self.high[k]) / sigma, 1e3)) + slice_rows * self.wanted / max(rows, 1)
            self.low[k] = max(self.floor[k], int(-normal.inv_cdf(share) * sigma)) if share < 1 else self.floor[k]
        self.low = np.minimum(self.low, self.high)

    def best(self, window: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Places of the first rows of each window, as many as it misses."""
        order = np.lexsort((ids, -scores, window))
        window = window[order]
        place = np.arange(len(order)) - np.searchsorted(window, window)
        return order[place < self.missing[window]]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first rows of each window among these rows."""
        least = np.full(len(self.ids), NEVER)
        np.minimum.at(least, self.anchor, self.low)
        asked = np.flatnonzero(least < NEVER)
        first, last = np.searchsorted(self.anchor, asked), np.searchsorted(self.anchor, asked, side="right")
        found = [np.empty(0, np.int64)] * 3
        for batch in batches:
            for part in (batch.slice(k, ROWS) for k in range(0, len(batch), ROWS)):
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                rows = whole_numbers(part.column(2), self.vectors.shape[1])
                a, r, score = threshold_join(self.vectors[asked], rows, least[asked])
                fits = (self.labels[asked[a]] == labels[r]) == self.same_label
                fits &= self.ids[asked[a]] != ids[r]
                a, r, score = a[fits], r[fits], score[fits]
                each = last[a] - first[a]
                window = np.repeat(first[a], each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                r, score = np.repeat(r, each), np.repeat(score, each)
                inside = (score >= self.low[window]) & (score <= self.high[window])
                new = (window[inside], ids[r[inside]], score[inside])
                found = [np.concatenate(both) for both in zip(found, new, strict=True)]
                kept = self.best(*found)
                found = [column[kept] for column in found]
        window, ids, scores = found
        columns = (self.ids[self.anchor[window]], self.positive[window], self.score[window], ids, scores)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in FOUND.split(", ")])


def fill(rows: DataFrame, windows: Windows, n_rows: int, spread: float, folder: str) -> DataFrame:
    """The first rows of every window, best first by ``rank``.

    Each pass takes the next slice of scores for the windows that are not full, and is
    stored.  Only the number of rows per window comes back to the driver.
    """
    spark, schema = rows.sparkSession, f"{FOUND}, rank int"
    stored, slice_rows = [], FIRST_SLICE
    window = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    while len(windows.anchor):
        windows.lower(n_rows, spread, slice_rows)
        shared = spark.sparkContext.broadcast(windows)
        stored.append(f"{folder}/{len(stored)}")
        (
            rows.mapInArrow(lambda batches, shared=shared: shared.value.search(batches), FOUND)
            .withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= windows.wanted)
            .write.parquet(stored[-1])
        )
        counts = spark.read.schema(schema).parquet(stored[-1]).groupBy("anchor_id", "positive_id").count().toArrow()
        keys = zip(counts[0].to_pylist(), counts[1].to_pylist(), strict=True)
        found = dict(zip(keys, counts[2].to_pylist(), strict=True))
        asked = zip(windows.ids[windows.anchor].tolist(), windows.positive.tolist(), strict=True)
        windows.missing = windows.missing - np.array([found.get(key, 0) for key in asked], np.int64)
        windows.high = windows.low - 1
        windows.take((windows.missing > 0) & (windows.high >= windows.floor))
        slice_rows *= NEXT_SLICE
    if not stored:
        return spark.createDataFrame([], schema)
    # Later slices have lower scores, so ranks go on from one to the next.
    return (
        spark.read.schema(schema)
        .parquet(*stored)
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= windows.wanted)
    )


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """The hardest negatives for every anchor and positive.

    Both tables have ``vec_id``, ``label`` and ``embedding``.  An anchor's positives are its
    best ``positives`` other rows of the same label.  Its negatives for each are the best
    ``negatives`` rows of other labels that score from ``least_percent`` to ``most_percent``
    of the positive's score.  Equal scores go by ascending ``vec_id``.

    Rows with a missing id, label, vector or component, or one that isn't finite, take no
    part.  Of anchors with the same id one counts.  Positives that score below 0 have no
    negatives.  Missing dimensions count as 0.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard_negatives")
    rows, anchors = usable(vectors), usable(anchors).dropDuplicates(["vec_id"])
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2)
    energy = F.avg(square / F.greatest(F.size("embedding"), F.lit(1)))
    n_rows, n_labels, energy = rows.agg(F.count("*"), F.approx_count_distinct("label"), energy).first()
    spread = SCALE * float(np.sqrt(min(energy or 0.0, LARGEST)))
    blocks, results = -(-anchors.count() // ANCHORS), []
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if not len(chosen):
            continue
        chosen = chosen.combine_chunks().to_batches()[0]
        width = max(1, int(chosen.column(2).value_lengths().to_numpy(zero_copy_only=False).max()))
        block_of = (chosen.column(0).to_numpy(), chosen.column(1).to_numpy(), whole_numbers(chosen.column(2), width))
        every = np.arange(len(chosen))
        nothing = np.zeros(len(chosen), np.int64)
        nearest = Windows(*block_of, True, positives).over(every, nothing, nothing, nothing, nothing + NEVER)
        found = fill(rows, nearest, n_rows // max(n_labels, 1), spread, f"{folder}/positives/{block}")
        found = found.orderBy("anchor_id", "rank").toArrow()
        anchor = np.searchsorted(block_of[0], found["anchor_id"].to_numpy())
        score = found["score"].to_numpy()
        below = Windows(*block_of, False, negatives).over(
            anchor, found["vec_id"].to_numpy(), score, -(-least_percent * score // 100), most_percent * score // 100
        )
        below.take(below.floor <= below.high)
        results.append(fill(rows, below, n_rows, spread, f"{folder}/negatives/{block}"))
    out = spark.createDataFrame([], f"{FOUND}, rank int")
    for result in results:
        out = out.unionByName(result)
    return out.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Mine negatives from the ``embeddings`` table, with every hundredth row as an anchor.

    Every seventh row gets the next label first, as a share of wrongly labelled rows that
    the mining has to live with.
    """
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.select("vec_id", moved.alias("label"), "embedding")
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
