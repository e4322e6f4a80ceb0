"""Joins documents whose sets of word shingles overlap by at least a given share, exactly.

A text's set holds a 64-bit hash of each run of five words.  Two texts are linked if what
their sets share is at least 80 % of what they hold together.

* Texts with equal sets become one node first, however many there are.
* Hashes have one order for all texts, with those of common passages last.  Texts that
  reach the share have one of the first fifth of their hashes in common, so nodes are only
  compared in groups that share such a hash and a band of set sizes.
* In a group, nodes lie in tiles in order of set size.  Tiles whose sizes are too far apart
  are skipped.  In the others, bitmaps give an upper bound of each overlap: every bit in
  which two bitmaps differ stands for at least one hash that only one set has.
* Pairs that pass are compared hash by hash.

Each member of a group is first compared with the one that looks nearest, or in large groups
with the one in the middle; then with the nearest of those not linked to it yet; then with all
of these.  What is linked isn't compared again, so a large group of near copies never gives all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.simhash import components
from millstream.llm.tables import documents, whole_text
from millstream.session import bounded_broadcast, run_folder

SHINGLE = 5
PERCENT = 80
SEED = 42
TILE = 256
# Pairs of rows whose bounds are worked out at once; small groups share such a stack of tiles.
STACKED = 1 << 18
GROUP_ROWS = 16_384
# Which pairs of a group are taken, one step after the other; the last one leaves none out.
STEPS = ("first", "nearest", "all")
# Hashes in so many texts of a sample are taken for common; this only sets their order.
SAMPLE = 4096
COMMON = 8
# Bits of the smallest and largest bitmaps.
BITMAPS = (64, 16_384)

PRINTS = "doc_id long, n_shingles int, set_key long, bitmap binary, groups array<long>"


def shingles(text: str, shingle: int = SHINGLE) -> np.ndarray:
    """The sorted distinct hashes of the runs of ``shingle`` words; of all words if there are fewer."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # of bytes, so only A to Z and ASCII white space count
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(SEED)), np.uint64, len(words))
    width = min(shingle, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = _mixed(runs ^ hashes[k : k + len(runs)])
    return np.unique(runs)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Each number as another one that looks random; different numbers stay different."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def bitmap_of(hashes: np.ndarray, bits: int) -> bytes:
    """One bit for each remainder of the hashes by ``bits``: whether an odd number of them has it."""
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def print_of(text: str, common: np.ndarray, percent: int, shingle: int) -> tuple[int, int, bytes, np.ndarray]:
    """Size of a text's set, a key that equal sets share, its bitmap and the groups it is compared in."""
    from xxhash import xxh64_intdigest

    hashes = shingles(text, shingle)
    size = len(hashes)
    if not size:
        return 0, 0, b"", hashes.view(np.int64)
    last = np.isin(hashes, common, assume_unique=True)
    first = np.concatenate([hashes[~last], hashes[last]])[: size - (-(-percent * size // 100)) + 1]
    # Bands end at powers of 4; sets that may have partners in the next band take part there too.
    band = (size.bit_length() - 1) // 2
    bands = [band] + [band + 1] * (100 * size >= percent * 4 ** (band + 1))
    groups = np.concatenate([_mixed(first + np.uint64(b)) for b in bands])
    bits = min(max(4 ** (bands[-1] + 1), BITMAPS[0]), BITMAPS[1])
    key = np.uint64(xxh64_intdigest(hashes.tobytes(), SEED)).astype(np.int64)
    return size, int(key), bitmap_of(hashes, bits), groups.view(np.int64)


def common_shingles(docs: DataFrame, shingle: int = SHINGLE) -> np.ndarray:
    """Hashes that many texts of a bounded sample have."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.empty(0, np.uint64), *(shingles(text.as_py(), shingle) for text in batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64))], ["hash"])

    parts = max(1, docs.count() // SAMPLE)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0).select(whole_text().alias("text"))
    counts = sample.mapInArrow(listed, "hash long").groupBy("hash").count().where(F.col("count") >= COMMON)
    return np.sort(counts.select("hash").toArrow()["hash"].to_numpy().view(np.uint64))


def prints(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """What is compared of every row; see ``print_of``."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, shingle))

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [print_of(text.as_py(), shared.value, percent, shingle) for text in batch.column(1)]
            types = [pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [c.split()[0] for c in PRINTS.split(", ")])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(printed, PRINTS)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with no group (equal values of the first column, side by side) cut in two."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        last = int(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[-1])
        if last or (waiting and waiting[-1].column(0)[-1].as_py() != keys[0]):
            # All but this batch's last group is complete; maybe that, too, begins a new one.
            yield pa.concat_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.concat_batches(waiting)


def shared_groups(nodes: DataFrame) -> DataFrame:
    """``group``, ``node`` and ``count`` (of the group's nodes) where it is two or more; groups with equal members are one."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            group, node = (column.to_numpy() for column in batch.columns)
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            sizes = np.diff(np.r_[starts, len(group)])
            members = np.add.reduceat(_mixed(_mixed(node.view(np.uint64) + np.uint64(SEED))), starts).view(np.int64)
            first = np.zeros(len(starts), bool)
            first[np.unique(members, return_index=True)[1]] = True
            chosen = np.repeat(first & (sizes > 1), sizes)
            columns = [np.repeat(members, sizes), node, np.repeat(sizes, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(c[chosen]) for c in columns], ["group", "node", "count"])

    placed = nodes.select(F.explode("groups").alias("group"), "node").repartition("group")
    return placed.sortWithinPartitions("group", "node").mapInArrow(kept, "group long, node long, count long").distinct()


def stacked_bitmaps(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """The bitmaps that lie at ``starts`` in ``words``, as rows of ``width`` 64-bit numbers.

    Halves of a bitmap laid over each other are the bitmap of half the length.
    """
    out = np.zeros((len(starts), width), np.uint64)
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        whole = words[starts[at, None] + np.arange(length)]
        out[at] = np.bitwise_xor.reduce(whole.reshape(len(at), -1, width), axis=1)
    return out


def highest_shares(one: list[np.ndarray], other: list[np.ndarray], percent: int) -> np.ndarray:
    """For stacked tiles: the share that each pair of their rows can reach at most.

    It is 0 where that is below ``percent`` or the rows are linked already.
    """
    (sizes_a, part_a, bits_a), (sizes_b, part_b, bits_b) = one, other
    sizes_a, sizes_b = sizes_a[:, :, None], sizes_b[:, None, :]
    total, differ = sizes_a + sizes_b, 0
    for k in range(bits_a.shape[2]):
        differ = differ + np.bitwise_count(bits_a[:, :, None, k] ^ bits_b[:, None, :, k]).astype(np.int32)
    most = np.minimum((total - differ) // 2, np.minimum(sizes_a, sizes_b))  # of what both sets hold
    near = (part_a[:, :, None] != part_b[:, None, :]) & (most > 0) & (100 * most >= percent * (total - most))
    return np.where(near, most / np.maximum(total - most, 1), 0)


def near_pairs(sizes: np.ndarray, part: np.ndarray, bitmaps: np.ndarray, percent: int, step: str) -> list[np.ndarray]:
    """Pairs of rows that may reach the share, as (place in the stack, row, row).

    Groups of one height are stacked: each has a line of ``sizes``, in ascending order and
    filled up with 0 in front.  Step "nearest" takes one pair for each row, that with the
    highest bound.  So does "first", but of large groups it takes the pairs with the row in
    the middle.
    """
    columns, (stack, height) = (sizes, part, bitmaps), sizes.shape
    if step == "first" and height > TILE:
        middle = height - ((sizes > 0).sum(axis=1) + 1) // 2
        share = highest_shares([c[np.arange(stack), middle][:, None] for c in columns], columns, percent)
        place, _, row = np.nonzero(share)
        return [place, middle[place], row]
    found, best, partner = [], np.zeros(sizes.shape), np.zeros(sizes.shape, np.int64)
    for i in range(0, height, TILE):
        a = [c[:, i : i + TILE] for c in columns]
        for j in range(i, height, TILE):
            b = [c[:, j : j + TILE] for c in columns]
            if (percent * b[0][:, 0] > 100 * a[0][:, -1]).all():
                break  # all later tiles have still larger sets
            share = highest_shares(a, b, percent)
            if step == "all":
                place, x, y = np.nonzero(share)
                found.append([place, x + i, y + j])
                continue
            for start, other, shares in ((i, j, share), (j, i, share.transpose(0, 2, 1))):
                rows, highest = slice(start, start + TILE), shares.max(axis=2)
                better = highest > best[:, rows]
                partner[:, rows][better] = shares.argmax(axis=2)[better] + other
                best[:, rows][better] = highest[better]
    if step == "all":
        return [np.concatenate(column) for column in zip(*found, strict=True)]
    place, row = np.nonzero(best)
    return [place, row, partner[place, row]]


def stacks(starts: np.ndarray, counts: np.ndarray, widths: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Groups to compare at once, with their common height and the width of their bitmaps."""
    heights = np.where(counts > TILE, counts, 1 << np.ceil(np.log2(counts)).astype(np.int64))
    for height, width in np.unique(np.array([heights, widths]), axis=1).T:
        chosen = np.flatnonzero((heights == height) & (widths == width))
        at_once = max(1, STACKED // min(height, TILE) ** 2)
        for k in range(0, len(chosen), at_once):
            yield chosen[k : k + at_once], int(height), int(width)


def candidates(rows: DataFrame, percent: int, step: str) -> DataFrame:
    """Pairs ``a`` > ``b`` of nodes to compare hash by hash, with the ``home`` group of each.

    ``rows`` has ``group``, ``size``, ``node``, ``part`` (nodes linked so far have one in
    common), ``bitmap`` and ``home``, which is the same within a group.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            group, size, node, part = (column.to_numpy() for column in batch.columns[:4])
            bitmap, home = batch.column(4).cast(pa.large_binary()), batch.column(5).to_numpy()
            ends = np.frombuffer(bitmap.buffers()[1], np.int64)[bitmap.offset :][: len(batch) + 1] // 8
            words = np.frombuffer(bitmap.buffers()[2], np.uint64, int(ends[-1]))
            bounds = np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(group)]
            widths = np.minimum.reduceat(np.diff(ends), bounds[:-1])
            several = np.diff(bounds) > 1
            starts, counts = bounds[:-1][several], np.diff(bounds)[several]
            found = [np.empty((3, 0), np.int64)]
            for chosen, height, width in stacks(starts, counts, widths[several]):
                at = (starts + counts)[chosen, None] + np.arange(-height, 0)
                filled = at >= starts[chosen, None]
                at[~filled] = 0
                lengths = np.where(filled, np.diff(ends)[at], 0)
                bits = stacked_bitmaps(words, ends[at.ravel()], lengths.ravel(), width).reshape(*at.shape, width)
                sizes = np.where(filled, size[at], 0).astype(np.int64)
                place, *pair = near_pairs(sizes, part[at], bits, percent, step)
                nodes = np.sort([node[at[place, row]] for row in pair], axis=0)
                found.append(np.array([home[starts[chosen[place]]], nodes[1], nodes[0]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["home", "a", "b"])

    sorted_rows = rows.select("group", "size", "node", "part", "bitmap", "home").repartition("group")
    sorted_rows = sorted_rows.sortWithinPartitions("group", "size", "node")
    return sorted_rows.mapInArrow(compared, "home long, a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """The distinct ``pairs`` of documents whose sets overlap by ``percent`` or more."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(text.as_py(), shingle).tobytes() for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc_id", "hashes"])

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for pair in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(hashes.as_buffer(), np.uint64) for hashes in pair)
                both = np.concatenate([one, other])
                both.sort(kind="stable")  # merges the two sorted runs
                common = int((both[1:] == both[:-1]).sum())
                near.append(100 * common >= percent * (len(both) - common))
            kept = pa.array(near, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(kept) for k in range(2)], ["a", "b"])

    asked = bounded_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.select("doc_id", whole_text().alias("text")).join(asked, "doc_id", "left_semi")
    sets = texts.mapInArrow(hashed, "doc_id long, hashes binary").checkpoint()
    pairs = pairs.distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.toDF(side, f"hashes_{side}"), side)
    return pairs.select("a", "b", "hashes_a", "hashes_b").mapInArrow(checked, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable by links between sets that overlap
    by ``percent`` or more.  Texts that are NULL, empty or blank are linked with nothing.
    Rows without a ``doc_id`` join the documents with an equal set but link none; with no
    such document, their component is NULL.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "shingle_join")
    prints(docs, percent, shingle).write.parquet(folder)
    # Of texts with equal sets, the one with the smallest id stands for all.
    stored = spark.read.parquet(folder)
    copied = stored.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    copied = bounded_broadcast(copied.where("n > 1").select("set_key", "first_id").checkpoint())
    stored = stored.join(copied, "set_key", "left").withColumn("node", F.coalesce("first_id", "doc_id"))
    nodes = stored.where("n_shingles > 0 AND doc_id = node")
    groups = shared_groups(nodes).checkpoint()
    # A crowded group is dealt to parts, in another way for each group.
    groups = groups.withColumn("parts", F.ceil(F.col("count") / GROUP_ROWS).cast("int"))
    dealt = F.pmod(F.xxhash64("group", "node"), "parts").cast("int")
    groups = groups.select("node", F.col("group").alias("home"), "count", "parts", dealt.alias("own"))
    links = linked = None
    for step in STEPS:
        rows = groups.withColumn("part", F.col("node"))
        if linked is not None:
            # Only groups whose members aren't all linked are of interest.
            rows = groups.join(linked.withColumnRenamed("component", "part"), "node", "left")
            rows = rows.withColumn("part", F.coalesce("part", "node"))
            open_groups = rows.groupBy("home").agg(F.min("part").alias("least"), F.max("part").alias("most"))
            rows = rows.join(open_groups.where("least < most"), "home", "left_semi")
        # In the last step, every two parts of a crowded group meet.
        other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)) if step == "all" else F.col("own")
        rows = rows.withColumn("other", other)
        rows = rows.withColumn("group", F.xxhash64("home", F.least("own", "other"), F.greatest("own", "other")))
        rows = rows.join(nodes.select("node", F.col("n_shingles").alias("size"), "bitmap"), "node")
        pairs = candidates(rows, percent, step).checkpoint()
        if step != "all":
            # A group in which no two members look near now has none later, either.
            unsure = (F.col("parts") > 1) | (F.col("count") > TILE if step == "first" else F.lit(False))
            groups = groups.join(pairs.select("home").union(groups.where(unsure).select("home")).distinct(), "home", "left_semi")
        new = confirmed(pairs.select("a", "b"), docs, percent, shingle)
        links = new if links is None else linked.toDF("a", "b").union(new)
        linked = components(links)
    component = F.coalesce("component", "node").alias("component_id")
    return stored.join(linked, "node", "left").select("doc_id", "n_shingles", component)


def document_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the near-duplicates of the corpus by the words that they share."""
    return near_duplicates(documents(spark, tables))
