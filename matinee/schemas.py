"""Viewing event constants and the schema of each pipeline stage. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The event types and device types that the publishing service accepts.
STARTED = "VIEW_STARTED"
FINISHED = "VIEW_FINISHED"
PAUSED = "VIEW_PAUSED"
RESUMED = "VIEW_RESUMED"
LIKED = "LIKED"
SEARCHED = "SEARCHED"
EVENT_TYPES = (STARTED, FINISHED, PAUSED, RESUMED, LIKED, SEARCHED)
DEVICE_TYPES = ("MOBILE", "DESKTOP", "TV", "TABLET")

# Playback events in the order a player emits them; used to break ties within the same second.
PLAYBACK_TYPES = (STARTED, PAUSED, RESUMED, FINISHED)

# A viewing is one user's events for one movie in one session.
VIEWING_KEY = ("user_id", "session_id", "movie_id")

_NON_STRING_COLUMN_TYPES = {
    "appended_at": TimestampType(),
    "computed_at": TimestampType(),
    "element_index": IntegerType(),
    "event_date": DateType(),
    "event_time": TimestampType(),
    "ingested_at": TimestampType(),
    "log_offset": LongType(),
    "log_partition": IntegerType(),
    "metric_date": DateType(),
    "payload": BinaryType(),
    "progress_seconds": IntegerType(),
    "received_at": TimestampType(),
    "request_id": LongType(),
    "schema_id": LongType(),
    "write_id": LongType(),
}


def _build_schema(*columns: str) -> StructType:
    return StructType(
        [
            StructField(name, _NON_STRING_COLUMN_TYPES.get(name, StringType()))
            for name in columns
        ]
    )


def _build_event_schema(time_column: str) -> StructType:
    return _build_schema(
        "event_id",
        "user_id",
        "movie_id",
        "event_type",
        time_column,
        "device_type",
        "session_id",
        "progress_seconds",
    )


REQUEST = _build_schema("request_id", "received_at", "body")
REQUEST_FIELDS = _build_schema(
    "user_id", "movie_id", "event_type", "device_type", "session_id", "progress_seconds"
)
VALID_ELEMENT = _build_schema("request_id", "element_index", *REQUEST_FIELDS.names)
INVALID_ELEMENT = _build_schema(
    "request_id", "element_index", "element_text", "errors", "body"
)
REJECTED_REQUEST = _build_schema(*REQUEST.names, "reason")
REQUEST_OUTCOME = _build_schema("request_id", "outcome")

MESSAGE = _build_schema(
    "log_offset", "log_partition", "appended_at", "message_key", "message_value"
)
PUBLISHED_MESSAGE = _build_schema(
    "request_id", "element_index", "issued_id", *MESSAGE.names
)
REJECTED_MESSAGE = _build_schema(*MESSAGE.names, "reason")

_ENVELOPE_COLUMNS = (
    "log_offset",
    "log_partition",
    "appended_at",
    "message_key",
    "schema_id",
)
ROUTED_MESSAGE = _build_schema(*_ENVELOPE_COLUMNS, "payload")
UNROUTABLE_MESSAGE = _build_schema(*_ENVELOPE_COLUMNS, "reason").add(
    "message_value", BinaryType()
)

RECEIPT = _build_schema("event_id", "receipt_status")
ISSUED_RECEIPT = _build_schema("request_id", "element_index", *RECEIPT.names)

WIRE_EVENT = _build_event_schema("timestamp")
QUEUED_EVENT = _build_event_schema("time_text")
REJECTED_EVENT = _build_schema(*QUEUED_EVENT.names, "reason")
EVENT = _build_event_schema("event_time")
DATED_EVENT = _build_schema(*EVENT.names, "event_date")
INGESTED_EVENT = _build_schema(*EVENT.names, "ingested_at")
STORED_EVENT = _build_schema(*INGESTED_EVENT.names, "event_date")

# Sort key for a message's position in the log, most significant column first.
LOG_POSITION = ("appended_at", "log_partition", "log_offset")
EVENT_POSITION = _build_schema("event_id", *LOG_POSITION)
EVENT_WITH_POSITION = _build_schema(*LOG_POSITION, *STORED_EVENT.names)

METRIC_KEY = ("metric_date", "metric_name")
METRIC = _build_schema(*METRIC_KEY, "metric_value", "computed_at")
METRIC_WRITE = _build_schema("write_id", *METRIC.names)
