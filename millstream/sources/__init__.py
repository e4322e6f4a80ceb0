"""Sources and sinks: the topic (Kafka or archived envelope folders), the
sensor catalog and the producer-side tables."""

from millstream.sources.catalog import read_catalog, sensor_catalog
from millstream.sources.topic import (
    kafka_read_options,
    kafka_write_options,
    read_envelope_stream,
    read_envelopes,
    read_topic,
    read_topic_batch,
    write_envelopes,
    write_topic,
)

__all__ = [
    "kafka_read_options",
    "kafka_write_options",
    "read_catalog",
    "read_envelope_stream",
    "read_envelopes",
    "read_topic",
    "read_topic_batch",
    "sensor_catalog",
    "write_envelopes",
    "write_topic",
]
