"""Column functions on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from millstream.functions import (
    decode_readings,
    encode_reading,
    epoch_millis,
    floor_div,
    fold_name,
    message_key,
    normalize_names,
    round_value,
    sensor_label,
    with_event_time,
)
from millstream.schemas import DECODED_COLUMNS, ENVELOPE_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=UTC)


def _envelopes(spark, bodies):
    """One envelope per (key, body) pair; bodies are made up for the test."""
    rows = [
        (None if k is None else k.encode(), None if b is None else b.encode(), "t", 0, i, T0, 0)
        for i, (k, b) in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_decode_keeps_every_row_and_nulls_bad_fields(spark):
    good = '{"sensor": "s-a", "machine": "m", "units": "degC", "time": 1772438400000, "value": 21.5}'
    bodies = [
        ("s-a", good),
        ("s-a", '{"sensor":"s-a","machine":"m","units":"degC","time":1,"value":2}'),  # compact, integer value
        ("s-a", '{"sensor": "s-a", "machine": "m", "Units": "degC", "time": 5, "value": 1.0}'),  # wrong case
        ("s-a", '{"sensor": "s-a", "machine": "m", "units": "degC", "time": 5.5, "value": 1.0}'),  # fractional time
        ("s-a", '{"sensor": "s-a", "machine": "m", "units": "kN", "time": 5, "value": NaN}'),
        ("s-a", '{"sensor": "s-a", "machine": "m", "units": "kN", "time": 5, "value": 1.0, "diag": "x"}'),
        ("s-a", '{"sensor": "s-a", "machi'),  # truncated
        ("s-a", "not json at all"),
        ("s-a", ""),
        ("s-a", None),
        (None, good),
    ]
    out = decode_readings(_envelopes(spark, bodies))
    assert out.columns == DECODED_COLUMNS
    rows = out.collect()
    assert len(rows) == len(bodies)
    assert tuple(rows[0])[:6] == ("s-a", "s-a", "m", "degC", 1772438400000, 21.5)
    assert rows[1]["value"] == 2.0 and rows[1]["time"] == 1
    assert rows[2]["units"] is None and rows[2]["sensor"] == "s-a"
    assert rows[3]["time"] is None and rows[3]["value"] == 1.0
    assert math.isnan(rows[4]["value"])
    assert rows[5]["value"] == 1.0
    for r in rows[6:10]:
        assert r["key"] == "s-a"
        assert (r["sensor"], r["machine"], r["units"], r["time"], r["value"]) == (None,) * 5
    assert rows[10]["key"] is None and rows[10]["sensor"] == "s-a"


def test_label_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame(
        [("a", "kN"), (None, "kN"), ("a", None), ("", "")], "key string, units string"
    )
    got = [r[0] for r in df.select(sensor_label("key", "units")).collect()]
    assert got == ["a (kN)", None, None, " ()"]


def test_epoch_millis_rounds_half_up_on_both_sides_of_the_epoch(spark):
    us = [0, 499, 500, 1_499, 1_500, -500, -501, -1_500, 1_772_438_400_000_500]
    df = spark.createDataFrame([(u,) for u in us], "us long").select(F.timestamp_micros("us").alias("t"))
    got = [r[0] for r in df.select(epoch_millis("t")).collect()]
    assert got == [math.floor((u + 500) / 1000) for u in us]


def test_floor_div_rounds_down(spark):
    df = spark.createDataFrame([(7,), (-7,), (0,), (-1000,), (None,)], "x long")
    got = [r[0] for r in df.select(floor_div("x", 1000)).collect()]
    assert got == [0, -1, 0, -1, None]


def test_round_value_half_away_from_zero(spark):
    vals = [2.6745, -2.6745, 0.0625, 1.0005, 3.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], StructType([StructField("v", DoubleType())]))
    got = [r[0] for r in df.select(round_value("v")).collect()]
    assert got[:5] == [2.675, -2.675, 0.063, 1.001, 3.0]
    assert math.isnan(got[5]) and got[6] is None


def test_message_key_drops_non_ascii(spark):
    df = spark.createDataFrame([("pl00001-l00-dryer-tempé",), ("a‐b",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(message_key("s")).collect()]
    assert [None if g is None else bytes(g) for g in got] == [b"pl00001-l00-dryer-temp", b"ab", None, b""]


def test_fold_name_keeps_spaces_and_is_idempotent(spark):
    df = spark.createDataFrame([("PL00-L00-Press ", "M"), (None, None)], "sensor string, machine string")
    once = normalize_names(df)
    twice = normalize_names(once)
    assert once.collect() == twice.collect()
    assert once.first()["sensor"] == "pl00-l00-press "
    assert df.select(fold_name("sensor")).collect()[1][0] is None


def test_encode_then_decode_is_exact(spark):
    schema = StructType(
        [
            StructField("sensor", StringType()),
            StructField("machine", StringType()),
            StructField("units", StringType()),
            StructField("time", LongType()),
            StructField("value", DoubleType()),
        ]
    )
    rows = [
        ("s-a", "m", "degC", 1772438400123, 21.125),
        ("s-\"quoted\"", None, "m/s", -5, -0.001),
        ("s-b", "m", None, None, None),
        ("s-c", "m", "kN", 7, float("nan")),
        ("s-d", "m", "kN", 7, 1e300),
    ]
    df = spark.createDataFrame(rows, schema)
    env = df.select(
        F.col("sensor").cast("binary").alias("key"),
        encode_reading().alias("value"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit(T0).cast(TimestampType()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    back = decode_readings(env).orderBy("key").collect()
    want = sorted(rows, key=lambda r: r[0])
    for got, exp in zip(back, want):
        assert tuple(got)[1:5] == exp[:4]
        if isinstance(exp[4], float) and math.isnan(exp[4]):
            assert math.isnan(got["value"])
        else:
            assert got["value"] == exp[4]


def test_payload_event_time_survives_out_of_range_values(spark):
    df = spark.createDataFrame(
        [(1772438400000,), (None,), (9_223_372_036_854_775_807,)], "time long"
    ).withColumn("timestamp", F.lit(T0))
    got = [r[0] for r in with_event_time(df, "payload").select("event_time").collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 8, 0, 0)
    assert got[1] is None and got[2] is None
