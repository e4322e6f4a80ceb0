"""The topic: read records from Kafka or an envelope archive, and write them.

A Kafka deployment needs the ``spark-sql-kafka-0-10`` connector matching the
Spark version on the classpath.  Archived envelopes are Parquet with the
columns a Kafka source delivers (``ENVELOPE_SCHEMA``); they can be read as a
table or replayed as a stream, one file per micro-batch if asked.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millstream.schemas import ENVELOPE_SCHEMA
from millstream.session import path_is_file


def kafka_read_options(
    brokers: str, topic: str, starting_offsets: str = "earliest", **extra: str
) -> dict[str, str]:
    """Options that subscribe to one topic, replaying what is retained.

    ``extra`` passes further source options through, for example
    ``maxOffsetsPerTrigger`` to bound the first micro-batch.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **extra: str,
) -> DataFrame:
    """Subscribe to ``topic`` as an unbounded stream of envelopes."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_read_options(brokers, topic, starting_offsets, **extra).items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_batch(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    **extra: str,
) -> DataFrame:
    """Read what the topic retains now as a bounded table of envelopes."""
    reader = spark.read.format("kafka")
    opts = kafka_read_options(brokers, topic, starting_offsets, **extra)
    opts["endingOffsets"] = ending_offsets
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read archived envelopes (a Parquet file or folder) with the declared schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_envelope_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay archived envelopes as a stream.

    A file stream watches a folder; when ``path`` is one file, its folder is
    watched with a filter on the file name.  New files that land in the
    folder later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path_is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_write_options(brokers: str, topic: str, **extra: str) -> dict[str, str]:
    """Sink options: every record is acknowledged by all in-sync replicas.

    ``extra`` takes further options by name, such as a broker's security settings.
    """
    return {
        "kafka.bootstrap.servers": brokers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    } | {k: str(v) for k, v in extra.items()}


def write_topic(
    envelopes: DataFrame, brokers: str, topic: str, checkpoint: str | None = None, **extra: str
) -> StreamingQuery | None:
    """Publish ``key``/``value`` (and ``timestamp`` if present) records to Kafka.

    A stream of records is published continuously: its running query is returned
    and resumes from ``checkpoint``, which it must have.

    The write job succeeds only once the brokers acknowledged every record;
    Spark's Kafka sink is at-least-once, so a retried task can publish a
    record twice.
    """
    options = kafka_write_options(brokers, topic, **extra)
    if envelopes.isStreaming:
        if not checkpoint:
            raise ValueError("publishing a stream needs a checkpoint folder, or a restart would repeat or skip records")
        return envelopes.writeStream.format("kafka").options(**options, checkpointLocation=checkpoint).start()
    envelopes.write.format("kafka").options(**options).save()
    return None


def write_envelopes(envelopes: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write records to an envelope folder as Parquet.

    The job commit is the acknowledgement: the files become visible (with a
    ``_SUCCESS`` marker) only after every task has written its part.
    """
    envelopes.write.mode(mode).parquet(path)
