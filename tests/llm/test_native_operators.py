"""Fingerprints, license scans, quality rules and sharding against plain Python versions."""

from __future__ import annotations

import hashlib
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millstream.llm import fingerprint, licenses, quality_rules, sharding
from millstream.llm.tables import held_out, whole_text

WORD = r"[^\x20\x09-\x0D]+"


def _rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_edits_and_next_documents(docs):
    found = _rows(fingerprint.compare_with_edits(docs))
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0]))
    prints: dict[str, set[str]] = {}
    for k, (doc_id, text) in enumerate(rows):
        # The order's end goes on with the smallest id.
        following = rows[k + 1][1] if k + 1 < len(rows) else rows[1][1]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        row = found[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_next"] <= 1 and 0 <= row["near_edited"] <= 1
        prints.setdefault(text, set()).add(row["fingerprint"])
        prints.setdefault(edited, set()).add(row["edited_fingerprint"])
    assert all(len(p) == 1 for p in prints.values())
    assert len(set.union(*prints.values())) == len(prints)


def test_fingerprints_add_and_subtract_paragraphs_in_any_order(spark):
    texts = {"ab": "first one\nsecond two", "ba": "second two\nfirst one", "a": "first one", "b": "second two"}
    vectors = fingerprint.fingerprints(spark.createDataFrame([*texts.items()], "name string, text string"), ["name"])
    (row,) = vectors.groupBy().pivot("name", [*texts]).agg(F.first("vector")).collect()
    (sums,) = (
        spark.createDataFrame([row])
        .select(fingerprint.combined(F.col("a"), F.col("b")), fingerprint.combined(F.col("ab"), F.col("b"), -1))
        .collect()
    )
    assert row["ab"] == row["ba"] == sums[0]
    assert row["a"] == sums[1] != row["ab"]


def test_rule_counts(docs, no_labels):
    judged = quality_rules.judge_documents(docs, quality_rules.trusted_documents(no_labels))
    found = _rows(judged)
    for row in docs.collect():
        text = row["text"] or ""
        words = re.findall(WORD, text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often, covered = Counter(runs), set()
        for k, run in enumerate(runs):
            if often[run] > 1:
                covered.update(range(k, k + 5))
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        got = found[row["doc_id"]]
        assert tuple(got[c] for c in quality_rules.COUNTS) == expected
        assert got["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert got["kept"] == (not got["base_failed"])  # without trusted documents the ratio is 0


def test_rules_reject_what_trusted_documents_never_do(spark):
    # Made-up corpus: every third document ends each word in signs.
    text = "plain words follow other plain words here and go on for a while longer than ten"
    rows = [(k, " ".join(f"{w}{k}{'%%%' if k % 3 == 0 else 'ing'}" for w in text.split())) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = quality_rules.keep_good(docs, docs.where("doc_id % 3 > 0").select("doc_id"))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k in range(60) if k % 3}


def test_all_documents_marked_as_good_are_trusted(spark):
    marked = spark.range(80_000).selectExpr("id AS doc_id", "1 AS quality")
    expected = marked.where(~held_out()).count()
    assert quality_rules.trusted_documents(marked.union(marked)).count() == expected > 60_000


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "MIT License\n(The) Apache-License; mit license mit"),
        (2, "GNU general PUBLIC license"),
        (3, "permit license, mİt license"),
        (4, "unrelated\nLicensed under CC BY-NC 4.0.\nmore"),
        (5, "in version 2.0 you find this, licensed under the Apache terms"),
        (6, None),
    ]
    found = _rows(licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert tuple(found[1][c] for c in columns) == (8, 3, 0, 5, "apache,mit", "apache,mit", 1.0)
    assert tuple(found[2][c] for c in columns) == (4, 1, 1, 1, "gpl", "gpl", 1.0)
    assert tuple(found[3][c] for c in columns) == (4, 0, None, None, "", "", 0.0)
    assert (found[4]["base_labels"], found[4]["labels"], found[4]["score"]) == ("", "cc-by-nc", 1.0)
    assert (found[5]["base_labels"], found[5]["labels"], found[5]["score"]) == ("", "apache", pytest.approx(7 / 8))
    assert tuple(found[6][c] for c in columns) == (0, 0, None, None, "", "", 0.0)


def test_wrapped_notices_are_found_and_similar_licenses_are_not(spark):
    bsd = (
        "# Redistribution and use in source and binary forms, with or without\n"
        "# modification, are permitted provided that the following conditions\n# are met:\n#\n# 1. Keep this."
    )
    mit = "\n".join(textwrap.wrap(licenses.NOTICES[1][1], 60))
    boost = (
        "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software "
        "and accompanying documentation covered by\nthis license (the Software) to use, reproduce, display, distribute,\n"
        "execute, and transmit the Software, and to prepare derivative works of the\nSoftware, and to permit third-parties "
        "to whom the Software is furnished to\ndo so, all subject to the following:"
    )
    expected = {
        bsd: "bsd",
        mit: "mit",
        "Licensed under\nCC BY-NC 4.0.": "cc-by-nc",
        "Released under the BSD License.": "bsd",
        "Released under the ISC License.": "",
        "Licensed under CC BY 4.0.": "",
        "This work is licensed under the GNU Free Documentation License, version 3.": "",
        boost: "",
        "Released under the\n\nterms of the MIT": "",
    }
    docs = spark.createDataFrame([*enumerate(expected)], "doc_id long, text string")
    found = _rows(licenses.scan(docs))
    assert [found[k]["labels"] for k in range(len(expected))] == [*expected.values()]


def test_notice_search_finds_what_comparing_all_blocks_finds(docs):
    found = {(r["doc_id"], r["block"], r["label"], r["share"]) for r in licenses.find_notices(docs, contained=0.3).collect()}
    expected = set()
    for row in docs.collect():
        for number, paragraph in enumerate(re.split(r"\n(?:\s*\n)+", row["text"] or "")):
            words = set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", paragraph.lower()))
            for label, notice, names in licenses.notice_words(licenses.NOTICES):
                share = len(words & set(notice)) / len(notice)
                if share >= 0.3 and words.issuperset(names):
                    expected.add((row["doc_id"], number, label, share))
    assert found == expected != set()


def test_shards_are_even_and_gapless_with_a_third_of_equal_texts(spark):
    text = F.when(F.col("id") % 3 == 0, F.lit("same")).otherwise(F.repeat(F.lit("x"), F.col("id").cast("int") % 90))
    records = spark.range(6000).select(
        F.col("id").alias("doc_id"), (F.length(text) + 8).cast("long").alias("size"), F.xxhash64(text).alias("key")
    )
    rows = sharding.shard(records, 24).toPandas()
    filled = rows.groupby("shard")["size"].sum()
    assert len(rows) == 6000 and len(filled) == 24
    assert filled.max() <= 1.05 * filled.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])


def test_empty_tables_give_empty_results(nothing, no_labels):
    records = nothing.select("doc_id", F.length(whole_text()).cast("long").alias("size"), F.xxhash64("text").alias("key"))
    trusted = quality_rules.trusted_documents(no_labels)
    results = [
        fingerprint.compare_with_edits(nothing),
        licenses.scan(nothing),
        quality_rules.judge_documents(nothing, trusted),
        sharding.shard(records),
    ]
    assert [r.count() for r in results] == [0] * 4
