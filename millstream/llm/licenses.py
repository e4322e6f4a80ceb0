"""License scans: find license phrases and every text block that holds a known notice.

Phrases are found where their words stand next to each other.  Notices are found
by an exact set-similarity join.  A block (a paragraph: lines up to a blank one)
matches a notice if it holds at least ``CONTAINED`` of the notice's distinct words, in
any order and among any others, and all words that tell its license from similar ones.
The join compares few pairs and misses none:

* Words are ordered by how many documents of the corpus use them, rarest first.
* Prefix: a matching block has one of the notice's few rarest words, so blocks are
  joined to notices on those words only.
* Length and position: the words that both still have from that word on must
  be enough to reach the threshold.

Pairs that pass are compared in full.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import documents, small_table, whole_text

CONTAINED = 0.8

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, notice, and the words of it that name the license.
NOTICES = [
    ("mit", "Released under the MIT License.", "mit"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0.", "apache"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See "
        "the License for the specific language governing permissions and limitations under the License.",
        "",
    ),
    ("gpl", "This work is licensed under the GNU General Public License, version 3.", "gnu general public"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "gnu general public",
    ),
    ("bsd", "Released under the BSD License.", "bsd"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", "cc nc"),
    (
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "commons noncommercial",
    ),
]

# Everything in ASCII but digits, letters and the line feed.
_BETWEEN = r"[\x00-\x09\x0B-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _plain(text: Column) -> Column:
    """Lower-case words parted by blanks and line feeds.

    Only A to Z may turn into a to z.  Two other capitals have lower-case forms
    with such letters, so they are replaced first.
    """
    for capital in ("K", "İ"):
        text = F.replace(text, F.lit(capital), F.lit("ı"))
    return F.lower(F.regexp_replace(text, _BETWEEN, " "))


def _words(plain: Column) -> Column:
    return F.array_remove(F.split(F.replace(plain, F.lit("\n"), F.lit(" ")), " "), "")


def _paragraphs(plain: Column) -> Column:
    return F.split(plain, r"\n(?: *\n)+")


def _text_rows(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _plain(F.col("text")).alias("plain")
    )


def notice_words(notices: list[tuple[str, str, str]]) -> list[tuple[str, list[str], list[str]]]:
    """Label, distinct lower-case words and naming words of each notice."""
    return [(label, sorted(set(re.findall(r"[0-9a-z]+", text.lower()))), names.split()) for label, text, names in notices]


def rarest_first(docs: DataFrame, words: list[str]) -> list[str]:
    """``words`` by the number of documents that use them; ties in alphabetical order."""
    used = F.array_intersect(_words(F.col("plain")), F.lit(words))
    counts = _text_rows(docs).select(F.explode(used).alias("word")).groupBy("word").count().collect()
    found = {row["word"]: row["count"] for row in counts}
    return sorted(words, key=lambda w: (found.get(w, 0), w))


def find_notices(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """Each block that holds ``contained`` of a notice's words and all that name its license.

    Returns ``doc_id``, ``text_hash``, ``block`` (paragraph number from 0), ``label``
    and ``share`` (of the notice's words that the block holds).  A block that
    matches several notices gives a row for each.
    """
    sets = notice_words(notices)
    order = rarest_first(docs, sorted({w for _, words, _ in sets for w in words}))
    index = []
    for label, words, names in sets:
        words = sorted(words, key=order.index)
        needed = math.ceil(contained * len(words) - 1e-9)
        row = {"label": label, "notice": words, "needed": needed, "names": names}
        index += [{"word": w, "at": k, **row} for k, w in enumerate(words[: len(words) - needed + 1])]
    prefixes = small_table(
        docs.sparkSession,
        index,
        "word: string, at: int, label: string, notice: array<string>, needed: int, names: array<string>",
    )
    # The order of the first array stays, so each block's words come rarest first.
    known = F.array_intersect(F.lit(order), _words(F.col("paragraph")))
    fewest = min(row["needed"] for row in index)
    rest = F.least(F.size("notice") - F.col("at"), F.size("known") - F.col("pos"))
    shared = F.size(F.array_intersect("notice", "known"))
    return (
        _text_rows(docs)
        .select("doc_id", "text_hash", F.posexplode(_paragraphs(F.col("plain"))).alias("block", "paragraph"))
        .select("doc_id", "text_hash", "block", known.alias("known"))
        .where(F.size("known") >= fewest)
        .select("*", F.posexplode("known").alias("pos", "word"))
        .join(prefixes, "word")
        .where((F.size("known") >= F.col("needed")) & (rest >= F.col("needed")))
        .where((shared >= F.col("needed")) & (F.size(F.array_except("names", "known")) == 0))
        .select("doc_id", "text_hash", "block", "label", "notice", (shared / F.size("notice")).alias("share"))
        .distinct()
        .drop("notice")
    )


def _count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, " "), ""))


def _listed(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def find_phrases(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Where the phrases' words stand next to each other in each text.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_base`` (places),
    ``first_word`` and ``last_word`` (first word of the first and last place,
    counted from 0; NULL without a place) and ``base_labels`` (array).
    No phrase may begin with words that end another.
    """
    pattern = F.lit(f"(?<![^ ])(?:{'|'.join(map(re.escape, phrases))})(?![^ ])")
    joined, found = F.col("joined"), F.col("found")
    parts = F.split(joined, pattern)
    labels = F.array(*[F.when(F.array_contains(found, phrase), label) for phrase, label in phrases.items()])
    some = F.size(found) > 0
    return (
        _text_rows(docs)
        .select("doc_id", "text_hash", _words(F.col("plain")).alias("words"))
        .select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.array_join("words", " ").alias("joined"))
        .withColumn("found", F.regexp_extract_all("joined", pattern, F.lit(0)))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            F.size(found).cast("long").alias("n_base"),
            F.when(some, _count(F.get(parts, F.lit(0)))).cast("long").alias("first_word"),
            F.when(some, F.col("n_words") - _count(F.element_at(parts, -1)) - _count(F.get(found, F.size(found) - 1)))
            .cast("long")
            .alias("last_word"),
            F.array_compact(labels).alias("base_labels"),
        )
    )


def scan(docs: DataFrame) -> DataFrame:
    """One row per document with its phrases, the labels of both searches and a score.

    ``labels`` has the phrases' labels and those of matching notices.  ``score``
    is 1 for a phrase, else the largest share of a notice that a block holds, or
    0.  NULL texts count as empty; rows that repeat both id and text give one row.
    """
    phrases = find_phrases(docs)
    notices = find_notices(docs).groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share")
    )
    merged = (
        phrases.unionByName(notices, allowMissingColumns=True)
        .groupBy("doc_id", "text_hash")
        .agg(
            *[F.max(c).alias(c) for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")],
            F.coalesce(F.max("more"), F.array().cast("array<string>")).alias("more"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("share"),
        )
    )
    return merged.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        _listed(F.col("base_labels")).alias("base_labels"),
        _listed(F.concat("base_labels", "more")).alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.col("share")).alias("score"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Scan every document of the corpus for licenses."""
    return scan(documents(spark, tables))
