"""Language-model scoring: how much better a target model predicts a text than a background model.

Both are interpolated bigram models over the tokens of one tokenizer, which cover every
text.  The background model counts the whole corpus, the target model all documents marked
as good.  A document's score is the mean difference of the two models' losses (negative log
probabilities) over its tokens, so texts of any length compare.

The corpus is dealt to two halves by a hash of each text, and each half is scored by what the
other half counts.  So a text never meets its own counts, nor those of its exact copies, and
scores don't tell whether the target holds a document, only whether it reads like one.

Texts are tokenized once and their token ids are stored.  What depends on single tokens has the size of the vocabulary and goes to every task.  Pairs of
tokens grow with the corpus: a fixed number of the commonest goes to every task, and what
else a text holds is joined to the stored table of all pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.packing import byte_level_encoding
from millstream.llm.tables import documents, labelled_as, labels, whole_text
from millstream.session import bounded_broadcast, run_folder

# Weight of the bigram estimate; single tokens have the rest.
BIGRAM_SHARE = 0.7
# Token ids are below this; a pair's key is ((half * IDS) + token before) * IDS + token.
IDS = 1 << 16
# Stands before a text's first token.
START = IDS - 1
# At most so many pairs go to every task, 24 bytes each.
COMMON_PAIRS = 1 << 20
# Tokens worked on at a time; a longer text is worked on alone.
TOKENS = 1 << 20

IDS_OF = "doc_id long, row long, half int, ids binary"
PAIRS = "key long, target long, background long"
GAINS = "key long, background long, target_gain double, background_gain double"
SCORED = "doc_id long, row long, n_tokens long, target_loss double, background_loss double, others array<long>"


def half_of(text: str = "text"):
    """0 or 1; equal texts have the same."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The stored token ids (unsigned 16-bit) of every row, with a ``row`` number and the text's half."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer)
        for batch in batches:
            ids = [encoding.encode_to_numpy(t.as_py(), allowed_special="all").astype(np.uint16).tobytes() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], ["doc_id", "row", "half", "ids"])

    folder = run_folder(docs.sparkSession, "language_model_ids")
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), whole_text().alias("text"))
    texts.select("doc_id", "row", half_of().alias("half"), "text").mapInArrow(encoded, IDS_OF).write.parquet(folder)
    return docs.sparkSession.read.schema(IDS_OF).parquet(folder)


def in_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The same rows, few at a time, with the number of tokens of each and all their tokens; ids come last."""
    for batch in batches:
        ids = batch.column(batch.num_columns - 1)
        sizes = np.array([len(i.as_buffer()) // 2 for i in ids], np.int64)
        cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // TOKENS)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            tokens = np.frombuffer(b"".join(i.as_buffer() for i in ids[start:end]), np.uint16)
            yield batch.slice(start, end - start), sizes[start:end], tokens.astype(np.int64)


def pair_keys(tokens: np.ndarray, sizes: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """The keys of all pairs of neighbouring tokens, text by text."""
    before = np.r_[START, tokens[:-1]][: len(tokens)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    return (np.repeat(halves, sizes) * IDS + before) * IDS + tokens


def count_pairs(encoded: DataFrame, target: DataFrame) -> DataFrame:
    """How often each half has each pair, in all documents and in those that ``target`` lists."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes, tokens in in_portions(batches):
            halves, chosen = (batch.column(k).to_numpy() for k in range(2))
            keys = pair_keys(tokens, sizes, halves) * 2 + np.repeat(chosen, sizes)
            found, counts = np.unique(keys, return_counts=True)
            columns = [pa.array(c) for c in (found // 2, found % 2 * counts, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "target", "background"])

    chosen = bounded_broadcast(target.select("doc_id", F.lit(1).alias("in_target")))
    rows = encoded.join(chosen, "doc_id", "left").select("half", F.coalesce("in_target", F.lit(0)), "ids")
    return rows.mapInArrow(counted, PAIRS).groupBy("key").agg(*[F.sum(m).alias(m) for m in ("target", "background")])


class Models:
    """Both models of each half, as stored pair counts and arrays over the vocabulary."""

    def __init__(self, pairs: DataFrame):
        self.pairs = pairs
        # Of each model and half: how often a token stands before another, and its loss on its own.
        self.before, self.alone = np.zeros((2, 2 * IDS)), np.zeros((2, 2 * IDS))
        token, before = F.col("key") % IDS, F.floor(F.col("key") / IDS) % IDS
        half = F.floor(F.col("key") / IDS**2) * IDS
        for counts, place in ((self.before, half + before), (self.alone, half + token)):
            sums = pairs.groupBy(place.alias("place")).agg(F.sum("target"), F.sum("background")).toArrow()
            for model in range(2):
                counts[model, sums[0].to_numpy()] = sums[model + 1].to_numpy()
        known = int((self.alone[1].reshape(2, IDS).sum(axis=0) > 0).sum())
        for model in range(2):
            halves = self.alone[model].reshape(2, IDS)
            halves[:] = -np.log((1 - BIGRAM_SHARE) * (halves + 1) / (halves.sum(axis=1, keepdims=True) + max(known, 1)))

    def gains(self) -> DataFrame:
        """How much each model's loss falls where it has seen the pair, beside the pair's count."""
        shared = self.pairs.sparkSession.sparkContext.broadcast((self.before, self.alone))

        def gained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            before, alone = shared.value
            for batch in batches:
                key, *counts = (column.to_numpy() for column in batch.columns)
                earlier, single = key // IDS, key // IDS**2 * IDS + key % IDS
                gain = [
                    np.log1p(BIGRAM_SHARE * counts[m] / np.maximum(before[m, earlier], 1) * np.exp(alone[m, single]))
                    for m in range(2)
                ]
                columns = [key, counts[1], *gain]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in GAINS.split(", ")])

        return self.pairs.mapInArrow(gained, GAINS)


def train(encoded: DataFrame, target: DataFrame) -> Models:
    """Count the pairs of all texts and of those whose ``doc_id`` is in ``target``, which lists each once."""
    folder = run_folder(encoded.sparkSession, "language_model")
    count_pairs(encoded, target).write.parquet(folder)
    return Models(encoded.sparkSession.read.schema(PAIRS).parquet(folder))


def least_common(pairs: DataFrame, most: int = COMMON_PAIRS) -> int:
    """The smallest power of 2 such that at most ``most`` pairs occur so often."""
    sizes = pairs.groupBy((F.length(F.bin("background")) - 1).alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 1 << (sizes[0]["power"] + 1 if sizes else 0), 0
    for power, count in sizes:
        total += count
        if total > most:
            break
        least = 1 << power
    return least


def score_documents(encoded: DataFrame, models: Models, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Mean losses per token of every row of ``encode`` and their difference.

    Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``difference``
    (below 0: reads more like the target).  Texts that are NULL or empty have no tokens and
    losses 0.  Rows with equal texts have equal scores.
    """
    spark, folder = encoded.sparkSession, run_folder(encoded.sparkSession, "language_model_scores")
    gains, least = models.gains(), least_common(models.pairs, common_pairs)
    common = gains.where(F.col("background") >= least).orderBy("key").toArrow()
    known = [common[name].to_numpy() for name in ("key", "target_gain", "background_gain")]
    shared = spark.sparkContext.broadcast((models.alone, known))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone, (common_keys, *common_gains) = shared.value
        for batch, sizes, tokens in in_portions(batches):
            # Each text meets the counts of the other half.
            keys, place = np.unique(pair_keys(tokens, sizes, 1 - batch.column(2).to_numpy()), return_inverse=True)
            at = np.minimum(np.searchsorted(common_keys, keys), max(len(common_keys) - 1, 0))
            hit = common_keys[at] == keys if len(common_keys) else np.zeros(len(keys), bool)
            text, losses = np.repeat(np.arange(len(sizes)), sizes), []
            for model in range(2):
                loss = alone[model, keys // IDS**2 * IDS + keys % IDS]
                loss[hit] -= common_gains[model][at[hit]]
                losses.append(np.bincount(text, loss[place], minlength=len(sizes)))
            # Where all pairs are common, a missing one was never seen.
            rest = (~hit & (least > 1))[place]
            ends = np.r_[0, np.cumsum(np.bincount(text[rest], minlength=len(sizes)))].astype(np.int32)
            columns = [*batch.columns[:2], pa.array(sizes), *map(pa.array, losses), pa.ListArray.from_arrays(ends, keys[place[rest]])]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCORED.split(", ")])

    encoded.mapInArrow(scored, SCORED).write.parquet(folder)
    stored = spark.read.schema(SCORED).parquet(folder)
    others = stored.select("row", F.explode("others").alias("key")).join(gains.where(F.col("background") < least), "key")
    gained = others.groupBy("row").agg(*[F.sum(f"{m}_gain").alias(f"{m}_gain") for m in ("target", "background")])
    target, background = (
        ((F.col(f"{m}_loss") - F.coalesce(f"{m}_gain", F.lit(0.0))) / F.greatest("n_tokens", F.lit(1))).alias(f"{m}_loss")
        for m in ("target", "background")
    )
    means = stored.join(gained, "row", "left").select("doc_id", "n_tokens", target, background)
    return means.withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def document_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of the corpus; the target is all documents labelled as good."""
    docs, tokenizer = documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode(docs, tokenizer)
    return score_documents(encoded, train(encoded, labelled_as(labels(spark, tables), "quality", 1)))
