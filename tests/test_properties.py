"""Properties that hold on any input: window coverage and catalog splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millstream.plans import common, conform, windows


@pytest.fixture(params=["tiny", "odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_sliding_window_counts_cover_every_record_twice(spark, tables):
    counts = windows.window_record_counts(spark, tables).agg(F.sum("n").alias("n")).first()["n"]
    records = common.envelopes(spark, tables).where(F.col("timestamp").isNotNull()).count()
    assert counts == 2 * records


def test_minute_rollup_covers_every_record_once(spark, tables):
    rolled = windows.label_minute_rollup(spark, tables).agg(F.sum("n").alias("n")).first()["n"]
    records = common.envelopes(spark, tables).where(F.col("timestamp").isNotNull()).count()
    assert rolled == records


def test_valid_and_rejected_readings_add_up_to_the_archive(spark, tables):
    valid = conform.conform_readings(spark, tables).count()
    rejected = conform.reject_readings(spark, tables).count()
    assert valid + rejected == common.envelopes(spark, tables).count()
