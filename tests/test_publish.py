"""Publish jobs: what is written parses back to exactly the intended reading.

Expected values are computed in plain Python from the samples table: integer
microseconds for the nearest millisecond and ``decimal`` half-up rounding on
the shortest decimal spelling of each double.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from millstream.functions.decode import parse_payload
from millstream.plans import common, publish
from millstream.schemas import READING_FIELDS
from tests.conftest import duck

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _millis(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ((ts - EPOCH) // dt.timedelta(microseconds=1) + 500) // 1000


def _round3(v):
    if v is None or math.isnan(v) or math.isinf(v) or abs(v) >= 1e17:
        return v
    return float(Decimal(repr(v)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def _ascii(name):
    return None if name is None else "".join(ch for ch in name if ord(ch) < 128).encode("ascii")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _norm(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


def _expected_samples(spark, tables):
    rows = common.samples(spark, tables).select("sensor", "machine", "units", "taken", "value").collect()
    return [(r["sensor"], r["machine"], r["units"], _millis(r["taken"]), _round3(r["value"])) for r in rows]


def _parsed(df, body="value"):
    p = df.select("*", parse_payload(F.col(body).cast("string")).alias("_p"))
    return p.select("*", *[F.col(f"_p.{f}").alias(f"_{f}") for f in READING_FIELDS])


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_payload_encode_parses_back_to_the_rounded_sample(spark, request, which):
    tables = request.getfixturevalue(which)
    out = _parsed(publish.payload_encode(spark, tables), body="body")
    got = [tuple(r[f"_{f}"] for f in READING_FIELDS) for r in out.collect()]
    assert Counter(map(_norm, got)) == Counter(map(_norm, _expected_samples(spark, tables)))
    for r in out.limit(200).collect():
        fields = list(json.loads(r["body"].decode("utf-8"), object_pairs_hook=lambda kv: kv))
        assert [k for k, _ in fields] == READING_FIELDS


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_published_samples_carry_key_body_and_instant(spark, request, which):
    tables = request.getfixturevalue(which)
    out = _parsed(publish.publish_samples(spark, tables)).collect()
    got = Counter(
        _norm((bytes(r["key"]) if r["key"] is not None else None, *[r[f"_{f}"] for f in READING_FIELDS],
               _millis(r["timestamp"]) if r["timestamp"] is not None else None))
        for r in out
    )
    want = Counter(_norm((_ascii(s), s, m, u, t, v, t)) for s, m, u, t, v in _expected_samples(spark, tables))
    assert got == want


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_republished_readings_decode_to_the_conformed_rows(spark, request, which):
    tables = request.getfixturevalue(which)
    out = _parsed(publish.conformed_republish(spark, tables)).collect()
    got = Counter(
        _norm((bytes(r["key"]), *[r[f"_{f}"] for f in READING_FIELDS], _millis(r["timestamp"]))) for r in out
    )
    sql = (
        f"{common.CONFORMED_PREFIX_SQL} SELECT sensor, machine, units, time, value, "
        "coalesce(time, (epoch_us(timestamp) + 500) // 1000) FROM valid"
    )
    valid = duck(tables).execute(sql).fetchall()
    want = Counter(_norm((_ascii(s), s, m, u, t, v, ts)) for s, m, u, t, v, ts in valid)
    assert got == want
