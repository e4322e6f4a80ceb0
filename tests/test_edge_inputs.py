"""Jobs over small archives that the tests build: one-sided, out-of-range and repeated records."""

from __future__ import annotations

import datetime as dt
from unittest.mock import MagicMock

import pytest

from millstream.functions.decode import decode_readings, record_digest
from millstream.plans import conform, publish, quality, stats
from millstream.schemas import ENVELOPE_SCHEMA
from millstream.sources.topic import kafka_read_options, kafka_write_options, write_topic

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def _archive(spark, folder, bodies) -> str:
    rows = [(b"press-temp", None if b is None else b.encode(), "t", 0, k, NOON, 0) for k, b in enumerate(bodies)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{folder}/envelopes.parquet")
    sensors = [("press-temp", "press", "degC", 10.0, 1.0, "p1")]
    names = "sensor string, machine string, units string, mean double, stddev double, plant string"
    spark.createDataFrame(sensors, names).write.parquet(f"{folder}/sensors.parquet")
    return str(folder)


def _body(machine: str = "press", time: int = 1) -> str:
    return f'{{"sensor": "press-temp", "machine": "{machine}", "units": "degC", "time": {time}, "value": 1.5}}'


@pytest.mark.parametrize(("bodies", "valid", "rejected"), [([_body()], 1, 0), ([_body("dryer")], 0, 1), ([], 0, 0)])
def test_either_side_of_conforming_may_be_empty(spark, tmp_path, bodies, valid, rejected):
    tables = _archive(spark, tmp_path, bodies)
    assert conform.conform_readings(spark, tables).count() == valid
    assert conform.reject_readings(spark, tables).count() == rejected


def test_a_time_out_of_range_falls_back_to_the_record_time(spark, tmp_path):
    tables = _archive(spark, tmp_path, [_body(time=9_000_000_000_000_000_000)])
    (record,) = publish.conformed_republish(spark, tables).collect()
    assert record["timestamp"].astimezone(dt.timezone.utc) == NOON


def test_digests_tell_missing_empty_and_shifted_bytes_apart(spark):
    pairs = [(None, None), (b"", None), (None, b""), (b"", b""), (b"ab", b"c"), (b"a", b"bc")]
    rows = spark.createDataFrame(pairs, "key binary, value binary").select(record_digest().alias("d"))
    assert rows.distinct().count() == len(pairs)


@pytest.mark.parametrize("job", [stats.zscore_outliers, stats.ewma_per_sensor, quality.clock_skew, conform.pairs_valid])
def test_bodies_are_parsed_once(spark, tiny, job):
    plan = job(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_averages_without_repeats_shuffle_no_bodies(spark, tiny):
    plan = quality.deduplicated_average(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    keys = plan[plan.index("Aggregate [digest") if "Aggregate [digest" in plan else plan.index("Aggregate [timestamp") :]
    assert "value#" not in keys.split("],")[0]


def test_missing_bodies_keep_their_row(spark):
    rows = spark.createDataFrame([(b"k", None, NOON), (b"k", b"[1]", NOON)], "key binary, value binary, timestamp timestamp")
    assert [r["value"] for r in decode_readings(rows).collect()] == [None, None]


def test_broker_options_pass_through():
    secure = {"kafka.security.protocol": "SSL"}
    assert secure.items() <= kafka_read_options("b:9092", "t", **secure).items()
    assert secure.items() <= kafka_write_options("b:9092", "t", **secure).items()


def test_a_published_stream_needs_a_checkpoint_and_waits_for_all_brokers():
    stream = MagicMock(isStreaming=True)
    with pytest.raises(ValueError, match="checkpoint"):
        write_topic(stream, "b:9092", "clean")
    query = write_topic(stream, "b:9092", "clean", "hdfs:///ck", **{"kafka.security.protocol": "SSL"})
    stream.writeStream.format.assert_called_once_with("kafka")
    writer = stream.writeStream.format.return_value.options
    expected = kafka_write_options("b:9092", "clean", **{"kafka.security.protocol": "SSL"})
    assert writer.call_args.kwargs == expected | {"checkpointLocation": "hdfs:///ck"}
    assert expected["kafka.acks"] == "all"
    assert query is writer.return_value.start.return_value
