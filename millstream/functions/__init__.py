"""Column-level functions for decoding, labelling, time and encoding.

Each returns a Spark column expression (or a projection of a DataFrame), so
it runs inside whole-stage code generation on batch and streaming input.
"""

from millstream.functions.decode import (
    decode_envelope,
    decode_readings,
    flatten_reading,
    parse_payload,
    payload_time,
    rescaled_time,
    sensor_label,
    with_event_time,
    with_label,
)
from millstream.functions.encode import (
    encode_reading,
    epoch_millis,
    floor_div,
    message_key,
    round_value,
    to_envelopes,
)
from millstream.functions.names import fold_name, normalize_names

__all__ = [
    "decode_envelope",
    "decode_readings",
    "encode_reading",
    "epoch_millis",
    "flatten_reading",
    "floor_div",
    "fold_name",
    "message_key",
    "normalize_names",
    "parse_payload",
    "payload_time",
    "rescaled_time",
    "round_value",
    "sensor_label",
    "to_envelopes",
    "with_event_time",
    "with_label",
]
