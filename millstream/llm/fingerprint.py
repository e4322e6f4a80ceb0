"""Document fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a wide vector and a text's fingerprint is the sum of
its paragraphs' vectors modulo powers of two.  The order of paragraphs doesn't
matter, and a paragraph can be added to or taken from a text by adding or
subtracting its vector, without reading the rest.

A paragraph's vector has two parts, both sums over the paragraph as a whole and
its pairs of neighbouring words:

* ``IDENTITY`` parts modulo 2**32.  Different multisets agree in all of them
  only by chance (128 bits).
* ``LANES`` signed counters modulo 2**16, each of which a hash moves up or down by
  one.  The scalar product of two texts' counters estimates how many word pairs
  they share, which gives a likeness from 0 to 1 without the texts.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millstream.llm.tables import cuts_passed, documents, long_array, whole_text

IDENTITY = 4
LANES = 64
ROWS_PER_RANGE = 1024
MAX_RANGES = 1 << 16

_LOW = 0xFFFFFFFF
_HALF = 1 << 15


def _signed(lane: Column) -> Column:
    """``lane`` modulo 2**16, from -2**15 on."""
    return F.pmod(lane + _HALF, F.lit(2 * _HALF)) - _HALF


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``vector`` (array of longs) of each text; ``keys`` name a row.

    Paragraphs end at line feeds.  NULL counts as the empty text, which has one
    empty paragraph.  Rows with equal keys are summed like one text.
    """
    paragraph, words = F.col("_paragraph"), F.split("_paragraph", " ")
    parts = F.arrays_zip(F.concat(F.array(paragraph), words).alias("a"), words.alias("b"))
    first, second = F.col("_first"), F.col("_second")
    identity = [F.sum(part) for h in (first, second) for part in (h.bitwiseAND(_LOW), F.shiftrightunsigned(h, 32))]
    # Two 1-bit counters at a time, far enough apart never to meet.
    pairs = [F.sum(F.shiftrightunsigned(first, k).bitwiseAND((1 << 32) | 1)) for k in range(LANES // 2)]
    sums = (
        texts.select(*keys, F.explode(F.split(whole_text(text), "\n")).alias("_paragraph"))
        .select(*keys, F.explode(parts).alias("_part"))
        .select(
            *keys,
            F.xxhash64("_part.a", "_part.b").alias("_first"),
            F.xxhash64(F.lit(1), "_part.b", "_part.a").alias("_second"),
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("_n"),
            *[s.alias(f"_i{k}") for k, s in enumerate(identity)],
            *[s.alias(f"_p{k}") for k, s in enumerate(pairs)],
        )
    )
    ones = [F.col(f"_p{k}").bitwiseAND(_LOW) for k in range(LANES // 2)]
    ones += [F.shiftrightunsigned(F.col(f"_p{k}"), 32) for k in range(LANES // 2)]
    vector = [F.col(f"_i{k}").bitwiseAND(_LOW) for k in range(IDENTITY)]
    return sums.select(*keys, F.array(*vector, *[_signed(2 * x - F.col("_n")) for x in ones]).alias("vector"))


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The vector of both texts' paragraphs together, or with ``sign`` -1 of ``a`` without ``b``'s."""
    return F.transform(
        F.arrays_zip(a.alias("a"), b.alias("b")),
        lambda x, k: F.when(k < IDENTITY, F.pmod(x["a"] + sign * x["b"], F.lit(_LOW + 1))).otherwise(
            _signed(x["a"] + sign * x["b"])
        ),
    )


def as_text(vector: Column) -> Column:
    """The vector as lowercase hexadecimal digits, 8 for each identity part and 4 for each lane."""
    digits = F.transform(
        vector,
        lambda x, k: F.when(k < IDENTITY, F.lpad(F.hex(x), 8, "0")).otherwise(
            F.lpad(F.hex(F.pmod(x, F.lit(2 * _HALF))), 4, "0")
        ),
    )
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word pairs that two texts have in common, from 0 to 1.

    Equal fingerprints give exactly 1.
    """
    lanes = F.slice(F.arrays_zip(a.alias("a"), b.alias("b")), IDENTITY + 1, LANES)
    sums = F.aggregate(
        lanes,
        F.struct(F.lit(0).cast("long").alias("both"), F.lit(0).cast("long").alias("own")),
        lambda s, x: F.struct(
            (s["both"] + 2 * x["a"] * x["b"]).alias("both"),
            (s["own"] + x["a"] * x["a"] + x["b"] * x["b"]).alias("own"),
        ),
        lambda s: F.when(s["own"] == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), s["both"] / s["own"])),
    )
    return F.when(a == b, F.lit(1.0)).otherwise(sums)


def with_next(docs: DataFrame) -> DataFrame:
    """Each text beside the text of the next document by ascending ``doc_id``.

    Returns ``range``, ``place`` (the row's place in its range), ``guest``,
    ``doc_id``, ``text`` and ``next_text``.  The last document is followed by
    the first.  Ids are cut into ranges of about ``ROWS_PER_RANGE`` rows, and
    the first document of each range also visits the range before it, where
    ``guest`` marks it.  Documents without an id come first.
    """
    ids = docs.agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).first()
    ranges = min(MAX_RANGES, ids["n"] // ROWS_PER_RANGE + 1)
    cuts = []
    if ranges > 1 and ids["first"] is not None:
        shares = [k / ranges for k in range(1, ranges)]
        found = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * ranges))).first()[0]
        cuts = sorted({c for c in found if c > ids["first"]})
    doc_id = F.col("doc_id")
    starts = long_array(cuts) if cuts else F.array().cast("array<bigint>")
    before = F.when(doc_id == ids["first"], F.lit(len(cuts))).when(F.get(starts, F.col("_own") - 1) == doc_id, F.col("_own") - 1)
    visits = F.filter(
        F.array(
            F.struct(F.col("_own").alias("range"), F.lit(False).alias("guest")),
            F.struct(before.alias("range"), F.lit(True).alias("guest")),
        ),
        lambda v: v["range"].isNotNull(),
    )
    order = Window.partitionBy("range").orderBy("guest", "doc_id", F.xxhash64("text"))
    return (
        docs.select("doc_id", whole_text().alias("text"))
        .withColumn("_own", cuts_passed(doc_id, cuts))
        .select("doc_id", "text", F.inline(visits))
        .withColumn("place", F.row_number().over(order))
        .withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit("")))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited copy of it, and compare them.

    The edited text has its last quarter (rounded down) replaced by as many
    characters from the start of the next document.  Returns one row per
    document: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to
    the edited text and to the next document.
    """
    n_chars = F.length("text").cast("long")
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.left("text", F.length("text") - cut), F.left("next_text", cut))
    keys = ["range", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    both = (
        with_next(docs)
        .withColumn("edited", edited)
        .select(
            "range",
            "place",
            "guest",
            "doc_id",
            n_chars.alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            F.explode(
                F.array(
                    F.struct(F.lit(False).alias("is_edited"), "text"),
                    F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")),
                )
            ).alias("v"),
        )
        .select(*keys, "v.is_edited", "v.text")
    )
    vectors = (
        fingerprints(both, [*keys, "is_edited"])
        .groupBy(*keys)
        .agg(
            F.max(F.when(~F.col("is_edited"), F.col("vector"))).alias("own"),
            F.max(F.when(F.col("is_edited"), F.col("vector"))).alias("edited"),
        )
        .withColumn("next", F.lead("own").over(Window.partitionBy("range").orderBy("place")))
    )
    return vectors.where(~F.col("guest")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        F.coalesce(likeness(F.col("own"), F.col("next")), F.lit(0.0)).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint every document of the corpus and an edited copy of it."""
    return compare_with_edits(documents(spark, tables))
