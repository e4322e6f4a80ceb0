"""Bounded-memory sketches: heavy hitters and approximate distinct counts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.session import ship_with_tasks


def _misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Weighted Misra-Gries summary of one partition's keys.

    Keeps at most ``counters`` keys.  Each Arrow batch is counted with pandas,
    added to the summary, and, when the summary grows past ``counters``
    keys, every count is lowered by the ``counters + 1``-th largest and
    non-positive keys are dropped.  Each estimate undercounts its key by at
    most (rows seen) / (counters + 1).
    """
    summary = pd.Series(dtype="int64")
    for batch in batches:
        counts = batch["key"].value_counts(dropna=True)
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({"key": summary.index.astype(str), "n_est": summary.values.astype("int64")})


def heavy_hitters(
    envelopes: DataFrame, share: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """Keys holding at least ``share`` of all records, in one bounded-memory pass.

    Every task summarises its partition with ``1/error`` counters; summing
    the per-task estimates of a key undercounts it by at most ``error * N``.
    Keys whose estimate reaches ``(share - error) * N`` are returned, so all
    keys with a true count of ``share * N`` or more are found, and none below
    ``(share - 2*error) * N``.  NULL keys are not counted.  Only the small
    summaries are shuffled.
    """
    counters = int(round(1.0 / error))
    ship_with_tasks(__name__)
    keys = envelopes.select(F.col("key").cast("string").alias("key"))
    total = envelopes.select(F.count(F.lit(1))).scalar()
    summaries = keys.mapInPandas(
        lambda it: _misra_gries(it, counters), schema="key string, n_est long"
    )
    merged = summaries.groupBy("key").agg(F.sum("n_est").alias("n_est"))
    return merged.where(F.col("n_est") >= F.lit(share - error) * total)


def approx_distinct(
    df: DataFrame, keys: tuple[str, ...], column: str, rsd: float = 0.01, out: str = "n_distinct"
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group, plus rows ``n``."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).alias(out), F.count(F.lit(1)).alias("n")
    )
