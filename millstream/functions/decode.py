"""Decoding topic records into readings.

The flow is: bytes to text (``decode_envelope``), JSON text to a struct with
the fixed reading schema (``parse_payload``), struct fields lifted beside the
key and record time (``flatten_reading``), then the ``sensor (units)`` label.
Nothing here drops a row: bad input becomes NULL fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millstream.schemas import READING_FIELDS, READING_SCHEMA

# Epoch milliseconds a Spark timestamp can hold (microseconds in a long).
_MAX_MILLIS = 9_223_372_036_854_775


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_envelope(df: DataFrame) -> DataFrame:
    """``key`` and ``value`` bytes as UTF-8 text, plus the record ``timestamp``.

    A cast never raises on invalid UTF-8 (unlike ``decode``); NULL stays NULL
    and empty bytes give the empty string.  All other connector columns
    (topic, partition, offset, timestampType) are dropped.
    """
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp"),
    )


def parse_payload(body: str | Column, schema: StructType = READING_SCHEMA) -> Column:
    """Parse a JSON body with a fixed schema, permissively.

    Field names match case-sensitively and extra fields are ignored.  An
    ill-typed field becomes NULL while the other fields are kept; a body that
    is not one JSON object gives NULL fields.  ``NaN`` numbers are accepted.
    Pass a narrower ``schema`` to parse only the fields a job needs.
    """
    return F.from_json(_col(body), schema, {"mode": "PERMISSIVE"})


def flatten_reading(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Lift the parsed payload fields beside ``key`` and ``timestamp``.

    The result has the seven decoded columns
    ``key, sensor, machine, units, time, value, timestamp``; ``value`` now
    holds the measurement, not the body text.
    """
    return df.select(
        "key", *[F.col(f"{payload}.{f}").alias(f) for f in READING_FIELDS], "timestamp"
    )


def decode_readings(envelopes: DataFrame, *keep: str, fields: Sequence[str] = READING_FIELDS) -> DataFrame:
    """Envelopes to flat readings, with the columns named in ``keep`` beside them.

    Of the body only ``fields`` are parsed, which is quicker when a job needs few.

    The parsed body is expanded as a one-row list rather than projected field by
    field.  Filters on its fields then stay above the parse, so each body is
    parsed once and not again for every condition.
    """
    body = parse_payload(F.col("value").cast("string"), StructType([READING_SCHEMA[f] for f in fields]))
    return envelopes.select(
        F.col("key").cast("string").alias("key"), F.inline_outer(F.array(body)), "timestamp", *keep
    )


def record_digest(key: str = "key", body: str = "value") -> Column:
    """A SHA-256 digest that stands for a record's key and body bytes.

    Sizes come first, so NULL, empty and shifted bytes give different digests.
    """
    sizes = F.concat_ws(",", *[F.coalesce(F.octet_length(c).cast("string"), F.lit("-")) for c in (key, body)])
    parts = [F.coalesce(F.col(c).cast("binary"), F.lit("").cast("binary")) for c in (key, body)]
    return F.unhex(F.sha2(F.concat(sizes.cast("binary"), F.lit(":").cast("binary"), *parts), 256))


def sensor_label(key: str | Column = "key", units: str | Column = "units") -> Column:
    """``'<key> (<units>)'``; NULL if either part is NULL, never a partial label.

    ``concat`` is used on purpose: ``concat_ws`` would skip a NULL part.
    """
    return F.concat(_col(key), F.lit(" ("), _col(units), F.lit(")"))


def with_label(df: DataFrame, out: str = "label") -> DataFrame:
    """Add the ``sensor (units)`` label built from the message key and body unit."""
    return df.withColumn(out, sensor_label("key", "units"))


def payload_time(time_ms: str | Column = "time") -> Column:
    """The body's epoch-millisecond ``time`` as an instant (NULL if NULL).

    Values beyond what a timestamp can hold are treated as missing rather
    than failing the job.
    """
    t = _col(time_ms)
    return F.when(t.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(t))


def rescaled_time(ts: str | Column = "timestamp") -> Column:
    """Whole seconds since the epoch read as epoch milliseconds.

    This reproduces arithmetic that mistakes a timestamp cast to long
    (seconds) for milliseconds: March 2026 lands in January 1970.  It exists
    to compare against the true envelope time, never as an event time.
    """
    return F.timestamp_millis(F.unix_seconds(_col(ts)))


def with_event_time(
    df: DataFrame, source: str = "envelope", out: str = "event_time"
) -> DataFrame:
    """Attach an event-time column.

    ``source`` is ``"envelope"`` (the record timestamp, the default),
    ``"payload"`` (the body's millisecond ``time``) or ``"rescaled"`` (see
    ``rescaled_time``).
    """
    if source == "envelope":
        expr = F.col("timestamp")
    elif source == "payload":
        expr = payload_time("time")
    elif source == "rescaled":
        expr = rescaled_time("timestamp")
    else:
        raise ValueError(f"unknown event-time source {source!r}")
    return df.withColumn(out, expr)
