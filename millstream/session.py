"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table, in rows, that joins ship to every task.  A catalog
# row is under 200 bytes, so this keeps a broadcast below about 100 MB.
BROADCAST_MAX_ROWS = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder
    set with ``setCheckpointDir``).  Stored tables and streaming checkpoints
    must live where every executor and a restarted driver can reach them, so
    a missing setting is an error rather than a silent local fallback.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share (for example on HDFS or object storage)"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/millstream/{job}/{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked, so the planner falls back to a shuffled join (and adaptive
    execution may still broadcast it if its runtime size turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` into many small tasks.

    Adaptive execution merges small tasks by their compressed size.  Readings compress so well
    that a merged task would sort gigabytes, so the number of tasks is fixed here.
    """
    return df.repartition(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def path_is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, path: str, folders_only: bool = False) -> list[str]:
    """Names of what lies in the folder ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() or not folders_only]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its final name in one step, so readers see all of it or nothing."""
    jvm = spark.sparkContext._jvm
    hsource, htarget = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = hsource.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(htarget.getParent())
    if not fs.rename(hsource, htarget):
        raise OSError(f"could not move {source} to {target}")


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; readers of tables pass over names that begin with ``_``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value for Python workers.

    Functions handed to ``mapInPandas`` are normally pickled by reference,
    which needs the package installed on every executor.  Pickling them by
    value lets a job run where only the driver has the package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
