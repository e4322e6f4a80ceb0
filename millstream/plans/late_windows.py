"""Readings that a windowed stream drops as late: counting them and mending the stored windows.

The archive tells in which order records arrived, so what a stream would drop follows from
one pass over it.  A stored window table is mended by comparing its row counts with those of
the archive, whatever batches the stream ran in.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.functions.decode import decode_readings, sensor_label
from millstream.functions.encode import floor_div
from millstream.operators.aggregate import utc_day, window_column, windowed_average
from millstream.operators.quality import LATE_BLOCK_OFFSETS
from millstream.plans import common
from millstream.plans.archive import replace_days
from millstream.session import bounded_broadcast, run_folder

SIZE, SLIDE, DELAY = "10 minutes", "5 minutes", "1 minute"
SLIDE_S = 300
ARRIVAL_HOURS = 6
LATE_COUNTS = "window_start timestamp, window_end timestamp, key string, n long, period long"
STORED_WINDOWS = "window_start timestamp, window_end timestamp, key string, value double, n long, day date"

# DuckDB: each reading in its two windows, with the watermark of the batch in which it arrives.
# Arrival periods of six hours are the batches; each one's watermark is the newest timestamp of
# all earlier ones minus a minute.
_PLACED_SQL = f"""{common.READINGS_PREFIX_SQL},
arrived AS (
    SELECT *, epoch_us(timestamp) AS us,
           epoch_us(max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset")) // 21600000000 AS period
    FROM readings
),
periods AS (
    SELECT period, max(max(us)) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - 60000000 AS watermark
    FROM arrived GROUP BY period
),
placed AS (
    SELECT (us // 300000000 - k) * 300000000 AS ws, key || ' (' || units || ')' AS key, watermark, value
    FROM arrived JOIN periods USING (period), (VALUES (0), (1)) AS shift(k)
)
SELECT timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + 600000000)) AS window_end, key,"""
STREAM_LATE_ROWS_SQL = f"{_PLACED_SQL} count(*) AS n FROM placed WHERE ws + 600000000 <= watermark GROUP BY ws, key"
LATE_WINDOW_REPAIR_SQL = f"""{_PLACED_SQL}
       count(*) FILTER (ws + 600000000 <= watermark) AS n_late,
       avg(value) FILTER ((ws + 600000000 <= watermark) IS NOT TRUE) AS streamed, avg(value) AS corrected
FROM placed GROUP BY ws, key HAVING n_late > 0"""


def label_series(envelopes: DataFrame, *keep: str) -> DataFrame:
    """``timestamp``, ``key`` (the label) and ``value`` of every record, with the columns in ``keep``."""
    return decode_readings(envelopes, *keep, fields=("units", "value")).select("timestamp", sensor_label().alias("key"), "value", *keep)


def _arrived(records: DataFrame, spans: DataFrame) -> DataFrame:
    """``records`` beside the span of offsets that each lies in."""
    part = ["topic", "partition", "block"]
    placed = records.withColumn("block", floor_div("offset", LATE_BLOCK_OFFSETS)).join(bounded_broadcast(spans), part)
    return placed.where("offset >= first AND (next IS NULL OR offset < next)").drop("first", "next")


def arrival_spans(envelopes: DataFrame, hours: int = ARRIVAL_HOURS) -> DataFrame:
    """The offsets that arrived in each ``period`` of ``hours`` (UTC), with the period's ``watermark``.

    A record arrives when the newest record up to it in its partition was stamped.  So a new
    period can begin only at the first record stamped in it, and a few spans per block of
    offsets stand for all records.  Windows end at full slides, so watermarks are rounded down
    to those, and the first record that reaches each slide tells when its windows close.
    ``reached`` is the watermark that a span's own records lead to.  Bodies aren't read.
    """
    part, stamped = ["topic", "partition"], floor_div(F.unix_seconds("timestamp"), hours * 3600)
    slide = floor_div(F.unix_seconds(F.col("timestamp") - F.expr(f"INTERVAL '{DELAY}'")), SLIDE_S)
    block = floor_div("offset", LATE_BLOCK_OFFSETS)
    slides = envelopes.groupBy(*part, block.alias("block"), stamped.alias("stamped"), slide.alias("slide"))
    so_far, in_block = (Window.partitionBy(*keys).orderBy("first") for keys in (part, [*part, "block"]))
    # Each block is reduced to its own changes of period before whole partitions are put in order.
    changes = slides.agg(F.min("offset").alias("first")).withColumn("newest", F.max("stamped").over(in_block))
    reached = F.timestamp_seconds(F.max("slide") * SLIDE_S).alias("reached")
    firsts = changes.groupBy(*part, "block", "newest").agg(F.min("first").alias("first"), reached)
    period, following = F.max("newest").over(so_far), F.lead("first").over(in_block)
    spans = firsts.select(*part, "block", "first", following.alias("next"), period.alias("period"), "reached").checkpoint()

    earlier = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)  # a few rows a day
    periods = spans.groupBy("period").agg(F.max("reached").alias("reached"))
    return spans.join(periods.select("period", F.max("reached").over(earlier).alias("watermark")), "period").checkpoint()


def placed_by_arrival(envelopes: DataFrame, hours: int = ARRIVAL_HOURS, spans: DataFrame | None = None) -> DataFrame:
    """Every reading once for each of its windows, with ``period`` and whether it came too ``late``.

    What arrives in the same ``hours`` (UTC) is one batch of the stream, and what was stamped
    before the batch sets its watermark.  ``spans`` are the archive's ``arrival_spans`` if
    they are known already.
    """
    spans = arrival_spans(envelopes, hours) if spans is None else spans
    arrived = _arrived(label_series(envelopes, "topic", "partition", "offset"), spans.drop("reached"))
    placed = arrived.select("timestamp", "key", "value", "period", "watermark")
    late = F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))
    return placed.withColumn("window", window_column("timestamp", SIZE, SLIDE)).withColumn("late", late)


def _window_columns(grouped: DataFrame, *columns: str) -> DataFrame:
    return grouped.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "key", *columns)


def stream_late_rows(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Readings per window and label that the sliding-window stream drops as late.

    High counts tell that the allowed minute of lateness is too short.  Counts are stored per
    period of arrival.  A later run with the same ``folder`` replaces the periods it finds.
    """
    folder = folder or run_folder(spark, "stream_late_rows")
    late = placed_by_arrival(common.envelopes(spark, tables)).where("late")
    counts = _window_columns(late.groupBy("period", "window", "key").agg(F.count(F.lit(1)).alias("n")), "n", "period")
    writer = counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("period").parquet(folder)
    stored = spark.read.schema(LATE_COUNTS).parquet(folder)
    return stored.groupBy("window_start", "window_end", "key").agg(F.sum("n").alias("n"))


def closed_windows(envelopes: DataFrame) -> DataFrame:
    """Mean and row count of every window that a stream has closed once it has read all of ``envelopes``."""
    newest = envelopes.select(F.max("timestamp") - F.expr(f"INTERVAL '{DELAY}'")).scalar()
    return windowed_average(label_series(envelopes), SIZE, SLIDE, with_count=True).where(F.col("window_end") <= newest)


def _same_window(start: Column, key: Column, other_start: Column, other_key: Column) -> Column:
    """Whether two tables' rows are of one window and label; joins sort by the hash, not by long labels."""
    hashed = F.xxhash64(start, key) == F.xxhash64(other_start, other_key)
    return hashed & (start == other_start) & key.eqNullSafe(other_key)


def missed_rows(stored: DataFrame, windows: DataFrame) -> DataFrame:
    """The ``windows`` of which a ``stored`` table has fewer rows or none.

    Returns ``window_start, window_end, key, n_late, streamed, corrected, n``: the rows that
    are missing, the stored mean, the right one, and the number of all rows.
    """
    old = stored.select("window_start", F.col("key").alias("stored_key"), F.col("value").alias("streamed"), F.col("n").alias("n_stored"))
    same = _same_window(windows["window_start"], windows["key"], old["window_start"], old["stored_key"])
    missing = windows["n"] - F.coalesce("n_stored", F.lit(0))
    return (
        windows.join(old, same, "left")
        .select(windows["window_start"], "window_end", "key", missing.alias("n_late"), "streamed", F.col("value").alias("corrected"), "n")
        .where("n_late > 0")
    )


def store_windows(windows: DataFrame, path: str) -> None:
    """Store windows with their row counts, one partition per UTC day; replaces the days it gets."""
    rows = windows.select("window_start", "window_end", "key", "value", "n", utc_day("window_start").alias("day"))
    replace_days(rows.hint("rebalance", "day"), path)  # else every task would open a file for every day


def repair_windows(path: str, windows: DataFrame) -> DataFrame:
    """Bring the window table at ``path`` in line with ``windows`` and return what was mended.

    Windows that lost rows are updated and those that lost all of them are inserted.  Only
    the days with such windows are written anew, each in one commit.  A second repair finds
    nothing to do.
    """
    stored = windows.sparkSession.read.schema(STORED_WINDOWS).parquet(path)
    missed = missed_rows(stored, windows).checkpoint()
    day = utc_day("window_start").alias("day")
    days = bounded_broadcast(missed.select(day).distinct())
    mended = missed.select("window_start", F.col("key").alias("mended_key"))
    same = _same_window(stored["window_start"], stored["key"], mended["window_start"], mended["mended_key"])
    kept = stored.join(days, "day", "left_semi").join(mended, same, "left_anti")
    corrected: Column = F.col("corrected").alias("value")
    right = missed.select("window_start", "window_end", "key", corrected, "n", day).hint("rebalance", "day")
    # What is kept comes day by day already, and old files stay in place until the new ones are complete.
    replace_days(kept.unionByName(right), path)
    return missed.drop("n")


def late_window_repair(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Mend the sliding windows that a stream stored, and list those that had lost late readings.

    The stored table holds what the stream keeps when it runs every six hours.
    """
    folder = folder or run_folder(spark, "late_window_repair")
    envelopes = common.envelopes(spark, tables)
    spans = arrival_spans(envelopes)
    newest = spans.select(F.max("reached")).scalar()
    in_time = F.when(~F.col("late"), F.struct("value"))
    # One pass over the archive gives both what the stream kept and what is right.
    windows = placed_by_arrival(envelopes, spans=spans).groupBy("window", "key").agg(
        F.avg(in_time["value"]).alias("streamed"),
        F.count(in_time).alias("n_streamed"),
        F.avg("value").alias("value"),
        F.count(F.lit(1)).alias("n"),
    )
    closed = _window_columns(windows, "streamed", "n_streamed", "value", "n").where(F.col("window_end") <= newest)
    closed = closed.persist(StorageLevel.DISK_ONLY)
    kept = closed.where("n_streamed > 0").select("window_start", "window_end", "key", F.col("streamed").alias("value"), F.col("n_streamed").alias("n"))
    store_windows(kept, folder)
    missed = repair_windows(folder, closed.drop("streamed", "n_streamed"))
    closed.unpersist()
    return missed
