"""Sharding: deal records to shards of near-equal size by sampled splitters.

Records are ordered by a key, here a hash of the text, so that equal texts stay
together.  A sample in which each record weighs as much as its size gives the
quantiles that cut the keys into many ranges of about equal size.  Exact sizes are
then summed for each range.  A range that turns out overfull is divided by a
second hash of the key, and a key too large for that by record id.  The resulting parts, largest first, each go to the shard that is emptiest.

The driver sees samples and sums whose number depends on the number of shards, never
on the number of records.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millstream.llm.tables import cuts_passed, documents, small_table, whole_text

SHARDS = 24
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16


def sampled_splitters(records: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut ``records`` into about ``ranges`` ranges of equal size.

    A record is drawn as often as its size holds sampling steps, with a hash of
    its id deciding on the last fraction of a step.
    """
    step = max(1.0, total / (ranges * SAMPLES_PER_RANGE))
    chance = F.pmod(F.xxhash64(F.lit("draw"), "doc_id", "key"), F.lit(1 << 20)) / (1 << 20)
    drawn = (
        records.withColumn("draws", F.floor(F.col("size") / step + chance))
        .where("draws > 0")
        .groupBy("key")
        .agg(F.sum("draws").alias("draws"))
        .collect()
    )
    weight = sum(row["draws"] for row in drawn)
    cuts, seen = [], 0
    for row in sorted(drawn):
        if seen * ranges >= (len(cuts) + 1) * weight:
            cuts.append(row["key"])
        seen += row["draws"]
    return cuts


def shard(records: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, gapless from 0).

    ``records`` has ``doc_id``, ``key`` and ``size`` (at least 1), of which only
    ``doc_id`` may be NULL.  It is stored once in the checkpoint folder, as it is
    read several times.  Records of one key share a shard unless they would fill a
    quarter of it.
    """
    spark = records.sparkSession
    records = records.checkpoint()
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    target = max(1, math.ceil(total / ranges))
    cuts = sampled_splitters(records, total, ranges)

    # Too large to stay together; at most 4 * shards keys are.
    heavy = records.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * 4 * shards > total).collect()
    heavy_keys = small_table(
        spark, [{"key": r["key"], "splits": -(-r["bytes"] // target)} for r in heavy], "key: long, splits: int"
    )
    ranged = records.withColumn("range", cuts_passed(F.col("key"), cuts)).join(heavy_keys, "key", "left")
    filled = ranged.where("splits IS NULL").groupBy("range").agg(F.sum("size").alias("bytes")).collect()
    overfull = small_table(
        spark,
        [{"range": r["range"], "pieces": -(-r["bytes"] // target)} for r in filled if r["bytes"] > target],
        "range: int, pieces: int",
    )
    piece = F.when(F.col("splits").isNotNull(), F.pmod(F.xxhash64("doc_id"), "splits")).otherwise(
        F.pmod(F.xxhash64(F.lit("divide"), "key"), F.coalesce("pieces", F.lit(1)))
    )
    lone_key = F.when(F.col("splits").isNotNull(), F.col("key"))
    parted = (
        ranged.join(overfull, "range", "left")
        .withColumn("part", F.xxhash64("range", F.coalesce(lone_key, F.lit(0)), piece))
        .drop("range", "splits", "pieces")
    )

    parts = parted.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    emptiest = [(0, number, 0) for number in range(shards)]
    places = []
    for row in sorted(parts, key=lambda r: (-r["bytes"], r["part"])):
        filled_bytes, number, slots = emptiest[0]
        places.append({"part": row["part"], "shard": number, "before": slots})
        heapq.heapreplace(emptiest, (filled_bytes + row["bytes"], number, slots + row["n"]))
    order = Window.partitionBy("part").orderBy("key", "doc_id")
    return (
        parted.join(small_table(spark, places, "part: long, shard: int, before: long"), "part")
        .withColumn("slot", F.col("before") + F.row_number().over(order) - 1)
        .drop("part", "before")
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Deal the corpus to shards of near-equal bytes; a document's size is its text and 8 bytes."""
    text = whole_text()
    records = documents(spark, tables).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    return shard(records).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
