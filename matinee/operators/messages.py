"""Serialize events to and from the wire format: JSON messages keyed by user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, struct, to_json, when

from matinee.functions import strict_json
from matinee.functions.times import parse_iso_time, utc_date
from matinee.schemas import QUEUED_EVENT, WIRE_EVENT

OK = "ok"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"
BAD_TIME = "bad_time"

# Maps column names to JSON field names; they differ only for the timestamp.
WIRE_FIELD_NAMES = dict(zip(QUEUED_EVENT.names, WIRE_EVENT.names, strict=True))


def encode(events: DataFrame) -> DataFrame:
    """Replace the eight event columns with ``message_key`` and ``message_value``."""
    payload = struct(
        *(col(column).alias(field) for column, field in WIRE_FIELD_NAMES.items())
    )
    value = to_json(payload, {"ignoreNullFields": "false"})
    return events.withColumns(
        {"message_key": col("user_id"), "message_value": value}
    ).drop(*WIRE_FIELD_NAMES)


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's ``outcome`` and the eight event columns, which are null unless the outcome is ``OK``.

    Only JSON types are validated: an unknown event type or a malformed timestamp still decodes.
    """
    parsed = col("_found")
    progress = col("_progress")
    string_fields = {
        column: field
        for column, field in WIRE_FIELD_NAMES.items()
        if column != "progress_seconds"
    }
    has_valid_fields = progress.isNotNull() | strict_json.is_missing_or_null(
        parsed.progress_seconds
    )
    for field in string_fields.values():
        has_valid_fields &= parsed[field].isNotNull()
    outcome = (
        when(parsed.isNull(), NOT_OBJECT)
        .when(has_valid_fields, OK)
        .otherwise(BAD_FIELD)
    )
    values = {column: parsed[field] for column, field in string_fields.items()} | {
        "progress_seconds": progress
    }
    is_ok = col("outcome") == OK
    return (
        strict_json.with_parsed(messages, "message_value", "_found")
        .withColumn(
            "_found",
            strict_json.extract_fields(
                parsed, list(string_fields.values()), ["progress_seconds"]
            ),
        )
        .withColumn("_progress", strict_json.as_integer(parsed.progress_seconds, "int"))
        # A single-row explode blocks predicate pushdown; otherwise each downstream filter would re-parse the JSON.
        .withColumn("outcome", explode(array(outcome)))
        .withColumns({column: when(is_ok, value) for column, value in values.items()})
        .drop("_found", "_progress")
    )


def normalize(events: DataFrame) -> DataFrame:
    """Add ``event_time`` in whole seconds and its UTC ``event_date``; both are null unless ``time_text`` is ISO."""
    timestamped = events.withColumn("event_time", parse_iso_time(col("time_text")))
    return timestamped.withColumn("event_date", utc_date("event_time"))


def to_events(messages: DataFrame) -> DataFrame:
    """Decode and normalize messages. Only invalid messages get a non-null ``reason`` and keep their raw text."""
    reason = when(col("outcome") != OK, col("outcome")).when(
        col("event_time").isNull(), BAD_TIME
    )
    events = normalize(decode(messages)).withColumn("reason", reason)
    return clear_valid_raw_text(events, isnull("reason")).drop("outcome", "time_text")


def clear_valid_raw_text(messages: DataFrame, is_valid: Column) -> DataFrame:
    """Set the raw key and value of valid messages to null; only quarantined messages need them."""
    return messages.withColumns(
        {name: when(~is_valid, col(name)) for name in ("message_key", "message_value")}
    )
