"""Quality rules: countable faults of a text, and a target-to-corpus likelihood ratio.

A document is rejected outright when it is too short or mostly repeats itself.
The others are judged by how much likelier their word endings are in trusted
documents than in the raw corpus.  Both sides are multinomials over hashed
n-grams: each pair of neighbouring word endings falls into one of a fixed
number of bins, and a bin's weight is the logarithm of the ratio of its two
probabilities.  The mean weight over a document's n-grams doesn't depend on its
length, so one fixed threshold holds for every document.

Everything here is a DataFrame expression.  Texts stay where the scan put them;
only bin counts and one short row per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millstream.llm.tables import documents, labelled_as, labels, whole_text, words_of
from millstream.session import bounded_broadcast

BINS = 1 << 16
ENDING = 3
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_RATIO = -0.2

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, although ``body`` has lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _windows(words: Column, length: int) -> Column:
    """Every run of ``length`` neighbouring words as a struct."""
    shifted = [F.slice(words, k + 1, F.greatest(F.size(words), F.lit(1))) for k in range(length)]
    return F.slice(F.arrays_zip(*shifted), 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))


def window_hashes(words: Column, length: int = WINDOW) -> Column:
    return F.transform(_windows(words, length), lambda w: F.xxhash64(w))


def repeated_words(hashes: Column, length: int = WINDOW) -> Column:
    """How many words lie in windows of ``length`` words that occur at least twice.

    ``hashes`` is a column of the windows' hashes in order.  Sorting them with
    their positions makes equal ones neighbours, so a long text takes n log n
    steps; texts without a repeated window skip the sort.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = _let(
        placed,
        lambda p: F.filter(
            p,
            lambda x, k: F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False)),
        ),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(starts, lambda x: x["i"])),
        F.struct(F.lit(-length).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(length), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered).cast("long")


def count_faults(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the text, its words, and the countable faults of each text.

    NULL texts count as empty.  ``n_dup_lines`` are the lines with a word that
    equal an earlier line.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    return (
        docs.select("doc_id", whole_text().alias("text"))
        .select("doc_id", "text", words_of(text).alias("words"), lines.alias("lines"))
        .select("*", window_hashes(F.col("words")).alias("windows"))
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            "words",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("windows")).alias("n_repeat_words"),
        )
    )


def _pairs(words: Column) -> Column:
    """Each word with the next one; the last has none."""
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"))


def _bin(pair: str) -> Column:
    endings = [F.substring(F.col(pair)[side], -ENDING, ENDING) for side in ("a", "b")]
    return F.pmod(F.xxhash64(*endings), F.lit(BINS)).cast("int")


def ngram_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bin`` and ``weight``: log of target probability over corpus probability.

    The corpus side counts the n-grams of all ``docs``, the target side those
    of all documents named in ``trusted``, which lists each id once.  Each
    bin gets one extra count on both sides.  Without trusted documents every
    weight is 0.
    """
    counts = (
        docs.select("doc_id", words_of(whole_text()).alias("words"))
        .join(bounded_broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left")
        .select("trusted", F.explode(_pairs(F.col("words"))).alias("pair"))
        .groupBy(_bin("pair").alias("bin"))
        .agg(F.count("*").alias("corpus"), F.count("trusted").alias("target"))
    )
    everything = Window.partitionBy()  # at most BINS rows
    share = {c: (F.col(c) + 1) / (F.sum(c).over(everything) + BINS) for c in ("target", "corpus")}
    return counts.select(
        "bin",
        F.when(F.sum("target").over(everything) == 0, F.lit(0.0))
        .otherwise(F.log(share["target"] / share["corpus"]))
        .alias("weight"),
    )


def judge_documents(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """The counts, the mean log-likelihood ratio and the verdict for each document.

    Returns ``doc_id``, ``text_hash``, the counts, ``ratio``, ``base_failed``
    and ``kept``.  Rows that repeat both id and text give one row.  A text
    without words has ratio 0 and fails the base rule.
    """
    weights = F.broadcast(ngram_weights(docs, trusted))
    per_document = (
        count_faults(docs)
        .select("doc_id", "text_hash", *COUNTS, F.explode_outer(_pairs(F.col("words"))).alias("pair"))
        .withColumn("bin", _bin("pair"))
        .join(weights, "bin", "left")
        .groupBy("doc_id", "text_hash", *COUNTS)
        .agg(F.coalesce(F.avg("weight"), F.lit(0.0)).alias("ratio"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return per_document.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio)
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents that people marked as good, without the held-out fold."""
    return labelled_as(labels, "quality", 1)


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    rejected = judge_documents(docs, trusted).where("NOT kept").select(
        F.col("doc_id").alias("_rejected"), F.col("text_hash").alias("_hash")
    )
    same = docs["doc_id"].eqNullSafe(F.col("_rejected")) & (F.xxhash64(whole_text(docs["text"])) == F.col("_hash"))
    return docs.join(rejected, same, "left_anti")


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document of the corpus; trusted are those labelled as good."""
    verdicts = judge_documents(documents(spark, tables), trusted_documents(labels(spark, tables)))
    return verdicts.select("doc_id", *COUNTS, "ratio", "base_failed", "kept")
