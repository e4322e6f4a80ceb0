"""Tables and small column helpers that the corpus operators share."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space other than the blank; both part words.
OTHER_SPACE = "\t\n\x0b\x0c\r"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def labels(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/labels.parquet")


def whole_text(text: str | Column = "text") -> Column:
    """The text with NULL read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: Column) -> Column:
    """The words between runs of ASCII white space; an empty array if none."""
    for space in OTHER_SPACE:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    digits = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(digits.cast("binary")) % folds == 0


def labelled_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` (doc_id, label) rows that models may learn from.

    Rows of the held-out fold and rows without a label are left out.  The
    sample is the rows with the smallest hashes of their ids, so it is the
    same in every run and small enough to broadcast.
    """
    return (
        labels.where(~held_out() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def labelled_as(labels: DataFrame, label: str, value: int) -> DataFrame:
    """``doc_id`` of every document with this label, once each; without the held-out fold."""
    return labels.where(~held_out() & (F.col(label) == value)).select("doc_id").distinct()


def long_array(values: list[int]) -> Column:
    """A constant array; one literal, however many values it has."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def cuts_passed(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at or below ``value``; 0 for NULL.

    A binary search, so a row costs the logarithm of the number of cuts.
    """
    if not cuts:
        return F.lit(0)
    cut, steps = long_array(cuts), [1 << k for k in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.coalesce(F.get(cut, at + step - 1) <= value, F.lit(False)), at + step).otherwise(at),
    )


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of rows that the driver holds anyway, marked for broadcast."""
    text = F.lit(json.dumps(rows))
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(text, f"array<struct<{schema}>>"))))
