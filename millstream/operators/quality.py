"""Data-quality reports over the topic archive and decoded readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.decode import parse_payload, sensor_label
from millstream.functions.encode import floor_div
from millstream.operators.aggregate import hour_start
from millstream.schemas import READING_FIELDS
from millstream.session import bounded_broadcast

# Offsets per block when scanning a partition for its running high mark.
LATE_BLOCK_OFFSETS = 1 << 16


def malformed_payloads(envelopes: DataFrame) -> DataFrame:
    """Records whose body does not yield all five fields, with the problem.

    ``no_body`` (NULL or empty body), ``unparsed`` (all five fields NULL:
    cut off, plain text, an array, ``{}`` or ``null``) or ``missing_field``.
    A NaN value or an unknown sensor counts as complete.
    """
    body = F.col("value").cast("string")
    parsed = envelopes.select("partition", "offset", body.alias("body"), parse_payload(body).alias("p"))
    fields = [F.col(f"p.{f}") for f in READING_FIELDS]
    any_null = F.lit(False)
    all_null = F.lit(True)
    for c in fields:
        any_null = any_null | c.isNull()
        all_null = all_null & c.isNull()
    problem = (
        F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit("no_body"))
        .when(all_null, F.lit("unparsed"))
        .otherwise(F.lit("missing_field"))
    )
    return parsed.where(any_null).select("partition", "offset", "body", problem.alias("problem"))


def duplicate_envelopes(envelopes: DataFrame) -> DataFrame:
    """(topic, partition, offset) positions stored more than once, with the copy count.

    A topic position identifies one record, so rows sharing it are copies of
    that record; grouping on the position alone shuffles a few bytes per row
    instead of every body.
    """
    return (
        envelopes.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def content_hash() -> Column:
    """64-bit hash of an envelope's key and body bytes (equal content, equal hash)."""
    return F.xxhash64(F.col("key"), F.col("value"))


def repeated_content(envelopes: DataFrame, distinct_positions: bool = False) -> DataFrame:
    """``(timestamp, _h)`` groups holding more than one row: the only candidates for repeats.

    Only the timestamp, the content hash and the position are shuffled, not
    the bodies.  Rows with equal key, body and timestamp always share a
    group, so every repeat is among the candidates; a hash collision only
    adds a candidate, which the exact comparison then rejects.  With
    ``distinct_positions``, copies at one topic position count once.
    """
    slim = envelopes.select("timestamp", content_hash().alias("_h"), "partition", "offset")
    if distinct_positions:
        slim = slim.dropDuplicates(["timestamp", "_h", "partition", "offset"])
    return (
        slim.groupBy("timestamp", "_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("timestamp", "_h")
    )


def retried_records(envelopes: DataFrame) -> DataFrame:
    """Records sent more than once: equal key, body and timestamp at several offsets.

    Exact repeats (the same topic position) count once; NULL keys and bodies
    compare equal as grouping keys.  Bodies are compared only for rows whose
    content hash and timestamp occur at more than one position.
    """
    hashed = envelopes.select("key", "value", "timestamp", "partition", "offset", content_hash().alias("_h"))
    candidates = hashed.join(
        repeated_content(envelopes, distinct_positions=True), ["timestamp", "_h"], "left_semi"
    )
    grouped = candidates.groupBy("timestamp", "_h", "key", "value").agg(
        F.min("offset").alias("first_offset"),
        F.count_distinct("partition", "offset").alias("sends"),
    )
    return grouped.where(F.col("sends") > 1).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
        "first_offset",
        F.col("sends").cast("long").alias("sends"),
    )


def earlier_high_marks(envelopes: DataFrame, *keep: str, block: int = LATE_BLOCK_OFFSETS) -> DataFrame:
    """Each record's position and time with the newest time before it in its partition.

    ``high_mark`` is the largest timestamp at a smaller offset of the same topic
    partition, NULL for the first record; columns named in ``keep`` stay beside it.  A
    keyed topic can put a third of all records in one partition, so the running maximum
    is computed in two levels: per block of ``block`` offsets (a bounded window each),
    plus the maximum of all earlier blocks from a small per-block table.  Exact repeats
    share their original's offset and its high mark.
    """
    part = ["topic", "partition"]
    rows = envelopes.select(*part, "offset", "timestamp", *keep).withColumn("_block", floor_div("offset", block))
    blocks = rows.groupBy(*part, "_block").agg(F.max("timestamp").alias("_block_max"))
    before = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "_block", F.max("_block_max").over(before).alias("_prior_max"))
    within = (
        Window.partitionBy(*part, "_block").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_in_block_max", F.max("timestamp").over(within))
    high = F.greatest(F.col("_prior_max"), F.col("_in_block_max"))
    return rows.join(blocks, [*part, "_block"], "left").select(
        *part, "offset", "timestamp", *keep, high.alias("high_mark")
    )


def late_arrivals(
    envelopes: DataFrame, allowed: str = "1 minute", block: int = LATE_BLOCK_OFFSETS
) -> DataFrame:
    """Records more than ``allowed`` behind the newest earlier record of their partition."""
    out = earlier_high_marks(envelopes, block=block)
    return out.where(F.col("timestamp") < F.col("high_mark") - F.expr(f"INTERVAL '{allowed}'")).select(
        "partition",
        "offset",
        "timestamp",
        "high_mark",
        (F.unix_millis("high_mark") - F.unix_millis("timestamp")).alias("lag_ms"),
    )


def key_payload_mismatch(envelopes: DataFrame) -> DataFrame:
    """Records whose key text and body sensor differ (NULL-safe, exact)."""
    key = F.col("value").cast("string")
    parsed = envelopes.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        parse_payload(key).getField("sensor").alias("sensor"),
    )
    return parsed.where(~F.col("key").eqNullSafe(F.col("sensor")))


def null_label_rows(readings: DataFrame) -> DataFrame:
    """Rows whose label is NULL, by cause: ``no_key`` else ``no_units``."""
    cause = F.when(F.col("key").isNull(), F.lit("no_key")).otherwise(F.lit("no_units"))
    return (
        readings.where(sensor_label("key", "units").isNull())
        .groupBy(cause.alias("cause"))
        .agg(F.count(F.lit(1)).alias("n"), F.count("value").alias("n_values"))
    )


def unknown_sensor_names(folded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Folded sensor names missing from the catalog, with counts and first/last seen."""
    names = bounded_broadcast(catalog.select("sensor"))
    unknown = folded.where(F.col("sensor").isNotNull()).join(names, "sensor", "left_anti")
    return unknown.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def silent_sensors(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog sensors that have no valid reading at all."""
    reporting = valid.select("sensor").distinct()
    return catalog.join(reporting, "sensor", "left_anti").select("sensor", "machine")


def unit_mismatch(valid: DataFrame) -> DataFrame:
    """Valid readings per (sensor, units) whose unit is not the catalog's.

    Needs ``catalog_units`` (as ``conform`` provides).  A NULL unit counts as
    different and forms its own group.
    """
    return (
        valid.where(~F.col("units").eqNullSafe(F.col("catalog_units")))
        .groupBy("sensor", "units")
        .agg(F.first("catalog_units").alias("catalog_units"), F.count(F.lit(1)).alias("n"))
    )


def wrong_machine_rate(known: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of known-sensor readings per catalog machine that state another machine."""
    side = bounded_broadcast(
        catalog.select(F.col("sensor").alias("_sensor"), F.col("machine").alias("_catalog_machine"))
    )
    j = known.join(side, known["sensor"] == side["_sensor"], "inner")
    wrong = F.col("machine").isNull() | (F.col("machine") != F.col("_catalog_machine"))
    g = j.groupBy(F.col("_catalog_machine").alias("machine")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(wrong, 1)).alias("wrong")
    )
    return g.withColumn("rate", F.col("wrong") / F.col("n"))


def clock_skew(readings: DataFrame) -> DataFrame:
    """Per key: envelope time minus body time, in milliseconds."""
    skew = F.unix_millis("timestamp") - F.col("time")
    rows = readings.where(F.col("time").isNotNull()).select("key", skew.alias("skew_ms"))
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("skew_ms").alias("min_skew_ms"),
        F.max("skew_ms").alias("max_skew_ms"),
        F.count(F.when(F.abs(F.col("skew_ms")) > 60_000, 1)).alias("over_minute"),
    )


def key_counts(envelopes: DataFrame) -> DataFrame:
    """Records per key text, NULL keys one group."""
    return envelopes.groupBy(F.col("key").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("n")
    )


def hot_keys(envelopes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys by record count with their share of all records.

    Ties go to the smaller key in byte order, NULL first.  The total is a
    scalar subquery over the per-key counts, so the table is scanned once.
    """
    counts = key_counts(envelopes)
    total = counts.select(F.sum("n")).scalar()
    ranked = counts.orderBy(F.col("n").desc(), F.col("key").asc_nulls_first()).limit(top)
    order = Window.orderBy(F.col("n").desc(), F.col("key").asc_nulls_first())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "key",
        "n",
        (F.col("n") / total).alias("share"),
    )


def reading_rate(envelopes: DataFrame) -> DataFrame:
    """Records per key text and whole UTC hour of the envelope timestamp."""
    return envelopes.groupBy(
        F.col("key").cast("string").alias("key"), hour_start("timestamp").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("n"))


def count_differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Rows that two tables hold in different numbers, with ``expected`` and ``found`` counts.

    Both have the same columns.  NULL equals NULL and NaN equals NaN.  Rows are counted
    within each task before they are shuffled.
    """
    both = expected.withColumn("_side", F.lit(0)).unionByName(found.withColumn("_side", F.lit(1)))
    counts = [F.count_if(F.col("_side") == side).alias(name) for side, name in enumerate(("expected", "found"))]
    return both.groupBy(*expected.columns).agg(*counts).where("expected <> found")
