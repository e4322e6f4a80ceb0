"""Exactly-once ``foreachBatch`` sinks with a fixed number of stored versions.

Spark replays an unfinished micro-batch with the same batch id after a failure or restart.
Batch ids count up by one, so each sink below deals batches to a fixed ring of folders.  A
replayed batch overwrites its own folder, and a later one that of a batch no longer needed.
What is stored stays bounded however long the stream runs and however often it restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.session import list_names, make_marker

VERSIONS = 3
# Batches between two summaries of a changelog.
COMPACT_EVERY = 16
_MARKER = "_batch-"


def _store(rows: DataFrame, slot: str, batch_id: int) -> None:
    """Overwrite a folder of the ring; readers see it once it has the marker of its batch."""
    rows.write.mode("overwrite").parquet(slot)
    make_marker(rows.sparkSession, f"{slot}/{_MARKER}{batch_id}")


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of each complete version by batch id."""
    slots = [f"{path}/{name}" for name in list_names(spark, path)]
    marked = [(name, slot) for slot in slots for name in list_names(spark, slot) if name.startswith(_MARKER)]
    return {int(name[len(_MARKER):]): slot for name, slot in marked}


def read_latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or ``None``."""
    versions = _versions(spark, path)
    return spark.read.parquet(versions[max(versions)]) if versions else None


def snapshot_sink(path: str, show_rows: int = 0) -> Callable[[DataFrame, int], None]:
    """Store each batch's complete result as the current version of the table at ``path``.

    Meant for complete output mode, where every batch carries the whole
    result; ``read_latest_version`` returns the current one.  Up to ``show_rows`` rows of
    each version are printed at full width.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"{path}/slot={batch_id % VERSIONS}"
        _store(batch, version, batch_id)
        if show_rows:
            batch.sparkSession.read.schema(batch.schema).parquet(version).show(show_rows, truncate=False)

    return write


def versioned_merge_sink(
    path: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Merge each batch into a stored table.

    Batch ``k`` reads the newest version below ``k``, merges the batch into
    it with ``merge(previous, batch)`` and writes version ``k``.  A replayed
    batch finds the same previous version and rewrites the same result, so a
    batch is applied once however often it runs.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        older = {k: slot for k, slot in _versions(spark, path).items() if k < batch_id}
        previous = spark.read.parquet(older[max(older)]) if older else None
        _store(merge(previous, batch), f"{path}/slot={batch_id % VERSIONS}", batch_id)

    return write


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def replace_rows(keys: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule for update output: batch rows replace stored rows with equal keys."""

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        if previous is None:
            return batch
        prev = previous.select(*batch.columns)
        kept = prev.join(batch, _null_safe_on(prev, batch, keys), "left_anti")
        return kept.unionByName(batch)

    return merge


def add_totals(
    keys: list[str], sums: list[str], aggregate: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule for additive totals.

    ``aggregate`` turns a raw batch into ``keys + sums`` partial totals;
    stored and new totals of equal keys are added (a NULL total stays NULL
    only while both sides are NULL), and new keys are inserted.
    """

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        part = aggregate(batch)
        if previous is None:
            return part
        prev = previous.select(*keys, *sums)
        p, b = prev.alias("p"), part.alias("b")
        j = p.join(b, _null_safe_on(p, b, keys), "full_outer")
        out = [F.coalesce(F.col(f"p.{k}"), F.col(f"b.{k}")).alias(k) for k in keys]
        for s in sums:
            ps, bs = F.col(f"p.{s}"), F.col(f"b.{s}")
            out.append(
                F.when(ps.isNull(), bs).when(bs.isNull(), ps).otherwise(ps + bs).alias(s)
            )
        return j.select(*out)

    return merge


def changelog_sink(path: str, keys: list[str], every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """Store each batch's changed rows (update mode); ``read_changelog`` gives the current table.

    Only the rows a batch revised are written, so a batch costs what it changed, not the size
    of the table.  Every ``every`` batches the current table is written as a summary, and the
    changes in it make room for new ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _store(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{path}/changes={batch_id % every}", batch_id)
        if (batch_id + 1) % every == 0:
            summary = f"{path}/summary={(batch_id + 1) // every % 2}"
            others = [slot for slot in _versions(batch.sparkSession, path).values() if slot != summary]
            # A number below 0 keeps the summary apart from the batch's own changes.
            _store(_newest(batch.sparkSession.read.parquet(*others), keys), summary, -1 - batch_id)

    return write


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from its newest batch; NULL key parts form their own groups, as in the stream."""
    rest = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table of a ``changelog_sink``, from its newest summary and the changes since."""
    return _newest(spark.read.parquet(*_versions(spark, path).values()), keys).drop("batch_id")
