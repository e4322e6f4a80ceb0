"""Streaming jobs over a stream of envelopes.

Each ``run_*`` function builds the streaming plan from the same operators
the batch jobs use, starts it into an exactly-once sink under ``folder``
(``folder/checkpoint`` holds offsets and state, ``folder/table`` the output)
and returns the running query.  Pass ``trigger={"availableNow": True}`` to
process what is there and stop, or leave it out to run until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millstream.functions.decode import decode_readings, payload_time, record_digest, with_label
from millstream.functions.encode import floor_div, to_envelopes
from millstream.operators.aggregate import average_by, is_number, windowed_average, with_lateness
from millstream.operators.catalog import conform, rejected_readings, valid_readings
from millstream.session import bounded_broadcast
from millstream.streaming.runner import start_query
from millstream.streaming.sinks import (
    add_totals,
    changelog_sink,
    replace_rows,
    snapshot_sink,
    versioned_merge_sink,
)

CONFORMED = ["key", "sensor", "machine", "units", "time", "value", "timestamp", "label", "mean", "stddev", "plant"]
REJECTED = ["key", "sensor", "machine", "units", "time", "value", "timestamp", "reason"]
# Each task joins its readings into sessions before the shuffle, so a busy machine sends few rows.
SESSIONS_MERGED_EARLY = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}
JUDGED = (
    "key string, sensor string, machine string, units string, time long, value double, timestamp timestamp, "
    "label string, mean double, stddev double, plant string, reason string, rejected boolean"
)


def labelled_series(envelopes: DataFrame) -> DataFrame:
    """``timestamp, key (the label), value`` from raw envelopes."""
    r = with_label(decode_readings(envelopes))
    return r.select("timestamp", F.col("label").alias("key"), "value")


def running_average(envelopes: DataFrame) -> DataFrame:
    """Mean per label over everything received; no record is ever too late."""
    return average_by(labelled_series(envelopes))


def run_running_average(
    envelopes: DataFrame, folder: str, trigger: dict | None = None, show_rows: int = 0
) -> StreamingQuery:
    """Running mean per label in complete mode; each trigger stores the whole result.

    Up to ``show_rows`` labels are also printed each time.
    """
    return start_query(
        running_average(envelopes),
        snapshot_sink(f"{folder}/table", show_rows),
        mode="complete",
        checkpoint=f"{folder}/checkpoint",
        trigger=trigger,
    )


def windowed_stream(
    envelopes: DataFrame, size: str = "10 minutes", slide: str | None = "5 minutes", delay: str = "1 minute"
) -> DataFrame:
    """Sliding-window mean and row count per label on envelope time with ``delay`` of lateness."""
    series = with_lateness(labelled_series(envelopes), "timestamp", delay)
    return windowed_average(series, size, slide, with_count=True)


def run_windowed_average(
    envelopes: DataFrame,
    folder: str,
    mode: str = "append",
    size: str = "10 minutes",
    slide: str | None = "5 minutes",
    delay: str = "1 minute",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Windowed means into a stored window table.

    ``append`` writes each window once, after the watermark passes its end
    (file sink, exactly once); ``update`` appends the windows each trigger
    changed to a changelog (``read_changelog`` gives the current table);
    ``complete`` stores every window each trigger.
    """
    df = windowed_stream(envelopes, size, slide, delay)
    table, ck = f"{folder}/table", f"{folder}/checkpoint"
    if mode == "append":
        return start_query(df, "parquet", mode="append", checkpoint=ck, trigger=trigger, path=table)
    if mode == "update":
        return start_query(df, changelog_sink(table, ["window_start", "key"]), mode="update", checkpoint=ck, trigger=trigger)
    if mode == "complete":
        return start_query(df, snapshot_sink(table), mode="complete", checkpoint=ck, trigger=trigger)
    raise ValueError(f"unknown output mode {mode!r}")


def run_republish(
    envelopes: DataFrame, catalog: DataFrame, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish valid readings as clean records to an envelope folder, as they arrive.

    Spark commits a batch's files in one step and only then marks it done, so a restart
    neither skips nor repeats a record.  For a Kafka topic, give ``clean_envelopes`` to
    ``sources.write_topic``.
    """
    return start_query(
        clean_envelopes(envelopes, catalog),
        "parquet",
        mode="append",
        checkpoint=f"{folder}/checkpoint",
        trigger=trigger,
        path=f"{folder}/table",
    )


def clean_envelopes(envelopes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid readings of raw records as new records keyed by folded sensor name.

    The record time is the body time, or the envelope time when that is NULL or beyond
    what a timestamp can hold.
    """
    valid = valid_readings(conform(with_label(decode_readings(envelopes)), catalog))
    return to_envelopes(valid, timestamp=F.coalesce(payload_time("time"), F.col("timestamp")))


def run_hourly_distinct_keys(
    envelopes: DataFrame, folder: str, delay: str = "1 minute", rsd: float = 0.01, trigger: dict | None = None
) -> StreamingQuery:
    """Approximate distinct keys and exact records per hour, appended as hours close."""
    keyed = envelopes.select(F.col("key").cast("string").alias("key"), "timestamp")
    agg = (
        with_lateness(keyed, "timestamp", delay)
        .groupBy(F.window("timestamp", "1 hour").alias("w"))
        .agg(F.approx_count_distinct("key", rsd).alias("n_keys"), F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("hour_start"), "n_keys", "n")
    )
    return start_query(
        agg, "parquet", mode="append", checkpoint=f"{folder}/checkpoint", trigger=trigger, path=f"{folder}/table"
    )


def run_conform(
    envelopes: DataFrame, catalog: DataFrame, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Conform continuously: each reading is written once, beside the valid or the rejected ones."""
    tagged = conform(with_label(decode_readings(envelopes)), catalog)
    judged = tagged.select(*CONFORMED, "reason", F.col("reason").isNotNull().alias("rejected"))
    return _append(judged, folder, trigger, partition_by="rejected")


def stored_valid(spark: SparkSession, folder: str) -> DataFrame:
    """The valid readings that ``run_conform`` stored under ``folder``."""
    return spark.read.schema(JUDGED).parquet(f"{folder}/table").where("NOT rejected").select(*CONFORMED)


def stored_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected readings that ``run_conform`` stored under ``folder``, with the reason."""
    return spark.read.schema(JUDGED).parquet(f"{folder}/table").where("rejected").select(*REJECTED)


def run_machine_average(
    envelopes: DataFrame, catalog: DataFrame, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running mean and count of valid readings per machine and unit (complete mode)."""
    v = valid_readings(conform(with_label(decode_readings(envelopes)), catalog))
    agg = v.groupBy("machine", "units").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n"))
    return start_query(
        agg, snapshot_sink(f"{folder}/table"), mode="complete", checkpoint=f"{folder}/checkpoint", trigger=trigger
    )


def run_reject_counts(
    envelopes: DataFrame, catalog: DataFrame, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running count of quarantined readings per reason and machine (update mode)."""
    rej = rejected_readings(conform(with_label(decode_readings(envelopes)), catalog))
    agg = rej.groupBy("reason", "machine").agg(F.count(F.lit(1)).alias("n"))
    sink = versioned_merge_sink(f"{folder}/table", replace_rows(["reason", "machine"]))
    return start_query(agg, sink, mode="update", checkpoint=f"{folder}/checkpoint", trigger=trigger)


def run_deduplicate(envelopes: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct (key, value, timestamp) reading once to a clean table.

    The state keeps a digest and the time of every reading seen, so a copy is
    dropped however late it comes; on a large deployment use the RocksDB state
    store provider.
    """
    digested = decode_readings(envelopes.withColumn("digest", record_digest()), "digest")
    clean = with_label(digested.dropDuplicates(["timestamp", "digest"]).drop("digest"))
    return start_query(
        clean, "parquet", mode="append", checkpoint=f"{folder}/checkpoint", trigger=trigger, path=f"{folder}/table"
    )


def _label_totals(batch: DataFrame) -> DataFrame:
    s = labelled_series(batch)
    return s.groupBy("key").agg(F.count("value").alias("n"), F.sum("value").alias("total"))


def run_average_upsert(envelopes: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch's per-label counts and sums into a stored average table.

    Batch ``k`` adds its partial totals to the version written by the batch
    before it, updating known labels and inserting new ones.
    """
    sink = versioned_merge_sink(f"{folder}/table", add_totals(["key"], ["n", "total"], _label_totals))
    return start_query(envelopes, sink, mode="append", checkpoint=f"{folder}/checkpoint", trigger=trigger)


def average_table(table: DataFrame) -> DataFrame:
    """``key, n, total, value`` from stored totals; value is NULL while n is 0."""
    value = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    return table.select("key", F.col("n").cast("long").alias("n"), "total", value.alias("value"))


def _valid_stream(envelopes: DataFrame, catalog: DataFrame, delay: str) -> DataFrame:
    """Valid readings of a stream on which every record, valid or not, moves the watermark."""
    return valid_readings(conform(with_label(decode_readings(with_lateness(envelopes, "timestamp", delay))), catalog))


def reporting_sessions(
    envelopes: DataFrame, catalog: DataFrame, keys: tuple[str, ...], gap_ms: int = 600_000, delay: str = "1 minute"
) -> DataFrame:
    """Stretches in which the readings of a group follow each other within ``gap_ms``.

    Returns ``keys, started, ended, n_sensors, n``.  A session is out once the watermark is
    more than the gap past its last reading; a late reading can still join two open ones.
    """
    # Record times are whole milliseconds, so one microsecond more takes in readings at the very gap.
    session = F.session_window("timestamp", f"{gap_ms * 1000 + 1} microseconds")
    grouped = _valid_stream(envelopes, catalog, delay).groupBy(session.alias("session"), *keys)
    sessions = grouped.agg(
        F.min("timestamp").alias("started"),
        F.max("timestamp").alias("ended"),
        F.collect_set("sensor").alias("sensors"),
        F.count(F.lit(1)).alias("n"),
    )
    return sessions.select(*keys, "started", "ended", F.size("sensors").cast("long").alias("n_sensors"), "n")


def run_machine_sessions(
    envelopes: DataFrame, catalog: DataFrame, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each machine's operating sessions as they close."""
    sessions = reporting_sessions(envelopes, catalog, ("machine",))
    return _append(sessions, folder, trigger, settings=SESSIONS_MERGED_EARLY)


def run_silence_alarms(
    envelopes: DataFrame, catalog: DataFrame, folder: str, gap_ms: int = 600_000, trigger: dict | None = None
) -> StreamingQuery:
    """Append an alarm once a sensor has sent nothing for ``gap_ms``, whether or not it reports again."""
    sessions = reporting_sessions(envelopes, catalog, ("sensor", "machine"), gap_ms)
    raised = F.timestamp_micros(F.unix_micros("ended") + gap_ms * 1000)
    alarms = sessions.select("sensor", "machine", F.col("ended").alias("last_seen"), raised.alias("raised"))
    return _append(alarms, folder, trigger, settings=SESSIONS_MERGED_EARLY)


def paired_readings(envelopes: DataFrame, catalog: DataFrame, within_s: int = 30, delay: str = "1 day") -> DataFrame:
    """Pairs of readings that two sensors of one machine took within ``within_s`` seconds.

    Counts distinct numeric readings in the catalog's unit.  Readings meet by machine and
    time slot, so the state of a busy machine spreads over tasks, and each is forgotten once
    no record within ``delay`` can match it.  The state holds about a ``delay`` of readings.
    """
    names = catalog.groupBy("machine").agg(F.min("sensor").alias("first_sensor"), F.max("sensor").alias("last_sensor"))
    ends = bounded_broadcast(names.withColumnRenamed("machine", "whole_machine"))

    def side(name: str) -> DataFrame:
        usable = _valid_stream(envelopes, catalog, delay).where((F.col("units") == F.col("catalog_units")) & is_number("value"))
        # A machine's last sensor by name is never the first of a pair, nor its first one the second.
        partner = F.col("sensor") < F.col("last_sensor") if name == "a" else F.col("sensor") > F.col("first_sensor")
        paired = usable.join(ends, (F.col("machine") == F.col("whole_machine")) & partner)
        # A valid reading's machine follows from its sensor.
        once = paired.select("machine", "sensor", "timestamp", "value").dropDuplicates(["sensor", "timestamp", "value"])
        # One reading stands in its own slot, the other one in the two that hold all instants near it.
        at, width = F.unix_seconds("timestamp"), 2 * within_s
        slot = floor_div(at, width) if name == "a" else floor_div(at - within_s, width)
        slots = F.array(slot) if name == "a" else F.array(slot, slot + 1)
        columns = [F.col(c).alias(f"{c}_{name}") for c in ("machine", "sensor", "timestamp", "value")]
        return once.select(*columns, F.explode(slots).alias(f"slot_{name}"))

    near = f"timestamp_b BETWEEN timestamp_a - INTERVAL {within_s} SECONDS AND timestamp_a + INTERVAL {within_s} SECONDS"
    same = "machine_a = machine_b AND slot_a = slot_b AND sensor_a < sensor_b"
    pairs = side("a").join(side("b"), F.expr(f"{same} AND {near}"))
    return pairs.select(
        F.col("machine_a").alias("machine"), "sensor_a", "timestamp_a", "value_a", "sensor_b", "timestamp_b", "value_b"
    )


def run_paired_readings(
    envelopes: DataFrame, catalog: DataFrame, folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each pair of readings taken at nearly the same time on one machine."""
    return _append(paired_readings(envelopes, catalog), folder, trigger)


def _append(
    rows: DataFrame,
    folder: str,
    trigger: dict | None,
    partition_by: str | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    return start_query(
        rows,
        "parquet",
        mode="append",
        checkpoint=f"{folder}/checkpoint",
        trigger=trigger,
        path=f"{folder}/table",
        partition_by=partition_by,
        settings=settings,
    )
