"""SimHash near-duplicates: 64-bit fingerprints linked at a small Hamming distance.

A fingerprint's bit is 1 if more than half of the hashes of a text's word shingles
have it set.  Every pair of fingerprints within the distance is found, exactly:

* Equal fingerprints become one node first, however many documents share them.
* Two fingerprints that differ in at most ``d`` bits agree in one of ``d + 1`` blocks
  of bits, so only nodes with an equal block are compared.
* Nodes with an equal block are compared in tiles with numpy's exclusive or and bit
  counts.  A tile holds nodes with about the same number of set bits; two tiles whose
  numbers differ by more than the distance can't hold a pair and are skipped.
* A crowded block is cut into parts, and each pair of parts is a group of its own.

A group returns links that connect its nodes, never all its pairs.  Chains of links
across groups are joined by rounds of small aggregates, each stored in the checkpoint
folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.llm.tables import documents, whole_text

SHINGLE = 3
DISTANCE = 3
SEED = 42
TILE = 512
# Pairs of rows compared at a time, about.
PAIRS = 1 << 20
GROUP_ROWS = 16_384


def text_fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # of bytes, so only A to Z and ASCII white space count
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) > shingle else [words]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.dtype("<u8"), count)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((text_fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(hashed, "doc_id long, bits long")


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each node's smallest known relative) after the links a[i] - b[i]."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        joined = np.arange(len(root))
        np.minimum.at(joined, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (joined[joined] != joined).any():
            joined = joined[joined]
        root = joined[root]


def connected(group: np.ndarray, bits: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For each of the fingerprints ``bits``, the index of the first one of its group it is connected to.

    A tile holds rows of one group whose numbers of set bits lie in one band.  Two tiles are
    compared only if those numbers come as near as ``distance``.
    """
    root, ones = np.arange(len(bits)), np.bitwise_count(bits).astype(np.int64)
    order = np.lexsort((ones, group))
    group, ones, bits = group[order], ones[order], bits[order]
    band, place = ones // (distance + 1), np.arange(len(bits))
    new = np.r_[True, (group[1:] != group[:-1]) | (band[1:] != band[:-1])][: len(bits)]
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % TILE == 0
    starts = np.flatnonzero(new)
    ends = np.r_[starts[1:], len(bits)]
    one, step = np.arange(len(starts)), 0
    while len(one):
        other = one + step
        near = group[starts[one]] == group[starts[other]]
        near &= ones[starts[other]] - ones[ends[one] - 1] <= distance
        # All later tiles of the group have still more ones.
        one, other = one[near], other[near]
        pairs = (ends[one] - starts[one]) * (ends[other] - starts[other])
        cuts = np.flatnonzero(np.diff(np.cumsum(pairs) // PAIRS)) + 1
        for x, y, n in zip(np.split(one, cuts), np.split(other, cuts), np.split(pairs, cuts), strict=True):
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            width = np.repeat(ends[y] - starts[y], n)
            a, b = np.repeat(starts[x], n) + at // width, np.repeat(starts[y], n) + at % width
            close = np.bitwise_count(bits[a] ^ bits[b]) <= distance
            root = _merge(root, order[a[close]], order[b[close]])
        step += 1
        one = one[one + step < len(starts)]
    return root


def _links(group: np.ndarray, bits: np.ndarray, node: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smaller node) that connect what is connected within each group.

    Rows come sorted by group and then node.
    """
    root = connected(group, bits, distance)
    found = np.flatnonzero(root != np.arange(len(root)))
    return node[found], node[root[found]]


def near_links(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a`` > ``b`` between ``node`` numbers whose distinct ``bits`` lie within ``distance``.

    They connect exactly the nodes that the full list of near pairs connects.
    """
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    blocks = [
        F.struct(
            F.lit(k).alias("block"),
            F.shiftrightunsigned("bits", low).bitwiseAND((1 << (high - low)) - 1).alias("value"),
        )
        for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    placed = nodes.select("node", "bits", F.inline(F.array(*blocks)))
    # At most GROUP_ROWS nodes a part; few blocks need more than one.
    crowded = (
        placed.groupBy("block", "value")
        .count()
        .where(F.col("count") > GROUP_ROWS)
        .select("block", "value", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("bits"), "parts").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    grouped = (
        placed.join(crowded, ["block", "value"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("node", "bits", "block", "value", part.alias("part"), other.alias("other"))
        .select(
            F.xxhash64("block", "value", F.least("part", "other"), F.greatest("part", "other")).alias("group"),
            "node",
            "bits",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _links(rows[0], rows[2].view(np.uint64), rows[1], distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        waiting = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([w, c.to_numpy()]) for w, c in zip(waiting, batch.columns, strict=True)]
            # The last group may go on in the next batch.
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            waiting = [r[last:] for r in rows]
            if last:
                yield linked([r[:last] for r in rows])
        if len(waiting[0]):
            yield linked(waiting)

    return grouped.repartition("group").sortWithinPartitions("group", "node").mapInArrow(compare, "a long, b long")


def are_stars(links: DataFrame) -> bool:
    """Whether every node of ``links`` has links to one smaller node only, and that one has none to a smaller one."""
    ends = F.array(F.struct(F.col("a").alias("node"), "b"), F.struct(F.col("b").alias("node"), F.lit(None).cast("long").alias("b")))
    nodes = links.select(F.inline(ends)).groupBy("node")
    nodes = nodes.agg(F.min("b").alias("least"), F.max("b").alias("most"), F.count_if(F.isnull("b")).alias("larger"))
    return nodes.where("least < most OR (least IS NOT NULL AND larger > 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) of each linked node but the smallest.

    ``links`` holds pairs ``a`` > ``b``.  Each round moves every node's links to its
    smallest neighbour, first those of larger nodes, then those of smaller ones,
    until only links to components' smallest members are left.
    """
    links = links.select("a", "b").checkpoint()
    by_node = Window.partitionBy("a").orderBy("b")
    while not are_stars(links):
        least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        larger = links.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b"))
        smaller = larger.select("a", "b", F.first("b").over(by_node).alias("least"), F.lag("b").over(by_node).alias("before"))
        smaller = smaller.where("before IS NULL OR before < b")  # each link once
        links = smaller.select(F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"))
        links = links.checkpoint()
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable by links between
    fingerprints at most ``distance`` bits apart.  NULL and empty texts have
    fingerprint 0.  Rows without a ``doc_id`` join the documents near them but
    link none; with none near, their component is NULL.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    found = components(near_links(nodes.where("node IS NOT NULL"), distance))
    component_of = nodes.join(found, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(component_of, "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have a near-duplicate with a smaller ``doc_id``.

    Rows with equal ids are one document and stay or go together.  Rows without an
    id stay.
    """
    copies = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs["doc_id"] == F.col("_copy"), "left_anti")


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the near-duplicates of the corpus; fingerprints are written as 16 hexadecimal digits."""
    return near_duplicates(documents(spark, tables)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
