"""Encoding readings as topic records: time stamps, rounding, key and body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions.decode import payload_time
from millstream.schemas import READING_FIELDS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(col: str | Column, divisor: int) -> Column:
    """Integer division rounding down, exact for magnitudes below 2**53."""
    c = _col(col)
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("long")


def epoch_millis(instant: str | Column) -> Column:
    """An instant as the *nearest* epoch millisecond, a half rounding up.

    ``unix_millis`` would round down; this adds half a millisecond first:
    ``(epoch microseconds + 500) div 1000``.
    """
    return floor_div(F.unix_micros(_col(instant)) + F.lit(500), 1000)


def round_value(value: str | Column, scale: int = 3) -> Column:
    """Round half away from zero on the shortest decimal form of the double.

    Spark's ``round`` goes through the double's shortest decimal spelling, so
    2.6745 gives 2.675 and 0.0625 gives 0.063; NaN and NULL pass through.
    """
    return F.round(_col(value), scale)


def message_key(name: str | Column) -> Column:
    """The name as ASCII bytes, every character above U+007F removed."""
    return F.regexp_replace(_col(name), r"[^\x00-\x7F]", "").cast("binary")


def encode_reading(
    sensor: str | Column = "sensor",
    machine: str | Column = "machine",
    units: str | Column = "units",
    time: str | Column = "time",
    value: str | Column = "value",
) -> Column:
    """The JSON body ``{sensor, machine, units, time, value}`` as UTF-8 bytes.

    Fields keep this order and a NULL is written as ``null``.  NaN is written
    as the string ``"NaN"``, which the reading parser reads back as NaN.
    """
    body = F.struct(
        _col(sensor).alias("sensor"),
        _col(machine).alias("machine"),
        _col(units).alias("units"),
        _col(time).cast("long").alias("time"),
        _col(value).cast("double").alias("value"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def to_envelopes(
    readings: DataFrame,
    key_from: str = "sensor",
    timestamp: Column | None = None,
) -> DataFrame:
    """Readings (the five body fields) to ``key, value, timestamp`` records.

    The key is ``message_key`` of ``key_from``; the record time defaults to
    the reading's ``time`` read as epoch milliseconds (NULL if out of range).
    """
    missing = [c for c in READING_FIELDS if c not in readings.columns]
    if missing:
        raise ValueError(f"readings lack columns {missing}")
    ts = timestamp if timestamp is not None else payload_time("time")
    return readings.select(
        message_key(key_from).alias("key"),
        encode_reading().alias("value"),
        ts.alias("timestamp"),
    )
