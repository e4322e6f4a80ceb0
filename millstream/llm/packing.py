"""Packing: cut tokenized documents into pieces that fill training sequences.

Whole windows of a long document are sequences of their own.  What remains of
each document goes to a pool, and the pool is dealt to windows by Karmarkar-Karp
multiway differencing: it keeps joining the two partial partitions with the
widest imbalance, fullest windows to emptiest, until one near-equal partition is
left.  If its fullest window exceeds the capacity, the pool is dealt again to one
window more.

Each task tokenizes and packs the rows it scans, so nothing is shuffled and memory
holds one Arrow batch and one pool.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import documents, whole_text

CAPACITY = 1024
POOL_WINDOWS = 32
# Tokens that a window of a full pool leaves free, so that small imbalances fit.
SPARE = 5
# Short pieces cut off the end of a remainder; they even out the windows.
TAILS = (64, 32, 16, 8)
END_OF_TEXT = 0

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)

# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(path: str):
    """An encoder with the ids of the byte-level BPE in a tokenizers JSON file.

    Such a file writes each byte as one printable character: itself where it
    is printable, else the next free character from 256 on.  The file's added tokens
    are special tokens of the encoder.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in piece): rank
        for piece, rank in tokenizer["model"]["vocab"].items()
        if piece not in special
    }
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def differencing(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Deal items to ``windows`` of near-equal size: (size, item numbers), fullest first."""
    empty = (0, None)
    # Each partial partition lists (size, nested pairs of items), fullest window first.
    heap = [(-size, k, [(size, k), *[empty] * (windows - 1)]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        joined = [
            (x[0] + y[0], (x[1], y[1])) if x[0] and y[0] else x if x[0] else y
            for x, y in zip(a, reversed(b), strict=True)
        ]
        joined.sort(key=lambda w: -w[0])
        made += 1
        heapq.heappush(heap, (joined[-1][0] - joined[0][0], made, joined))
    dealt = []
    for size, tree in heap[0][2] if heap else []:
        items, open_nodes = [], [tree]
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node, tuple):
                open_nodes += node
            elif node is not None:
                items.append(node)
        dealt.append((size, items))
    return dealt


def balanced_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Item numbers of each window; the fewest near-equal windows within ``capacity``.

    No item may be larger than ``capacity``.
    """
    windows = -(-sum(sizes) // capacity)
    while sizes:
        dealt = differencing(sizes, windows)
        if dealt[0][0] <= capacity:
            return [items for _, items in dealt if items]
        windows += 1
    return []


class _Packer:
    """Packs the documents of one task; ``rows`` collects finished pieces."""

    def __init__(self, first_sequence: int, capacity: int):
        self.sequence, self.capacity = first_sequence, capacity
        self.pool: list[tuple] = []
        self.pooled = 0
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.capacity:
            self._emit([(doc_id, start, ids[start : start + self.capacity], total)])
            start += self.capacity
        full = POOL_WINDOWS * (self.capacity - SPARE)
        for length in self._cuts(total - start):
            while length:
                fits = min(length, full - self.pooled)
                self.pool.append((doc_id, start, ids[start : start + fits], total))
                self.pooled += fits
                start, length = start + fits, length - fits
                if self.pooled == full:
                    self.flush()

    def _cuts(self, length: int) -> list[int]:
        tails = []
        for tail in TAILS:
            if length > 4 * tail:
                tails.append(tail)
                length -= tail
        return [length, *tails]

    def flush(self) -> None:
        for items in balanced_windows([len(p[2]) for p in self.pool], self.capacity):
            self._emit([self.pool[k] for k in items])
        self.pool, self.pooled = [], 0


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its text's token ids and ``END_OF_TEXT``; NULL texts count as
    empty.  Returns one row per piece: ``doc_id``, ``start`` (its document's
    tokens before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (its place in the sequence) and ``ids`` (little-endian unsigned 32-bit).
    ``tokenizer`` is a tokenizers JSON file that every executor can read.
    """

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer)
        packer = _Packer(TaskContext.get().partitionId() << 32, capacity)
        names = [field.split()[0] for field in PIECES.split(", ")]
        types = [pa.int64()] * 6 + [pa.binary()]

        def finished() -> pa.RecordBatch:
            columns = zip(*packer.rows, strict=True) if packer.rows else [[]] * len(names)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoding.encode(text.as_py(), allowed_special="all")
                ids.append(END_OF_TEXT)
                packer.add(doc_id, np.array(ids, dtype="<u4"))
                if len(packer.rows) >= 5_000:
                    yield finished()
        packer.flush()
        yield finished()

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(pack_rows, PIECES)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the corpus; a checksum stands for each piece's token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(documents(spark, tables), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
