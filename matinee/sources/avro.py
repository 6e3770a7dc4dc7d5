"""Serialize and deserialize wire events as Avro files and messages."""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    substr,
    substring,
    to_json,
    when,
)
from pyspark.sql.avro.functions import from_avro, to_avro

from matinee.operators.formats import HEADER_BYTES
from matinee.schemas import DEVICE_TYPES, EVENT_TYPES, QUEUED_EVENT, WIRE_EVENT

_ENUMS = {
    "event_type": ("EventType", EVENT_TYPES),
    "device_type": ("DeviceType", DEVICE_TYPES),
}
_OPTIONAL_FIELD = "progress_seconds"


def _avro_field(name: str) -> dict:
    if name in _ENUMS:
        enum_name, symbols = _ENUMS[name]
        return {
            "name": name,
            "type": {"type": "enum", "name": enum_name, "symbols": symbols},
        }
    if name == _OPTIONAL_FIELD:
        return {"name": name, "type": ["null", "int"], "default": None}
    return {"name": name, "type": "string"}


EVENT_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "MovieEvent",
        "namespace": "matinee",
        "fields": list(map(_avro_field, WIRE_EVENT.names)),
    }
)


def schema_violation_reason() -> Column:
    """Return the reason a wire event violates the Avro schema, or null if it conforms."""
    null_checks = (
        when(col(name).isNull(), f"missing {name}")
        for name in QUEUED_EVENT.names
        if name != _OPTIONAL_FIELD
    )
    enum_checks = (
        when(~col(name).isin(*symbols), f"unlisted {name}")
        for name, (_, symbols) in _ENUMS.items()
    )
    return coalesce(*null_checks, *enum_checks)


def write_events(events: DataFrame, path: str) -> None:
    """Write wire events to a new directory as Avro. All events must conform to the schema."""
    records = events.select(*QUEUED_EVENT.names).toDF(*WIRE_EVENT.names)
    records.write.format(_resolve_format(events.sparkSession)).option(
        "avroSchema", EVENT_SCHEMA
    ).save(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro files as wire events."""
    reader = spark.read.format(_resolve_format(spark)).option(
        "avroSchema", EVENT_SCHEMA
    )
    return reader.load(path).toDF(*QUEUED_EVENT.names)


def message_from_json(json_text: Column, schema_id: int) -> Column:
    """Encode a JSON message as Avro, prefixed with a zero magic byte and the 4-byte schema registry ID."""
    return concat(
        _header(schema_id), to_avro(from_json(json_text, WIRE_EVENT), EVENT_SCHEMA)
    )


def extract_payload(message: Column, schema_id: int) -> Column:
    """Return the payload after the message header, or null if the header does not match ``schema_id``."""
    header_matches = substring(message, 1, HEADER_BYTES) == _header(schema_id)
    return when(header_matches, substr(message, lit(HEADER_BYTES + 1)))


def message_to_json(message: Column, schema_id: int) -> Column:
    """Decode an Avro message to JSON. Undecodable messages are hex-encoded and quarantined downstream."""
    record = from_avro(
        extract_payload(message, schema_id), EVENT_SCHEMA, {"mode": "PERMISSIVE"}
    )
    return when(record.event_id.isNotNull(), to_json(record)).otherwise(F.hex(message))


def has_avro_package(spark: SparkSession) -> bool:
    """Check whether the ``spark-avro`` package is installed. It is required for messages but not for files."""
    try:
        spark.read.format("avro").schema(WIRE_EVENT).load([])
    except AnalysisException:
        return False
    return True


def _header(schema_id: int) -> Column:
    return lit(bytes(1) + schema_id.to_bytes(HEADER_BYTES - 1))


def _resolve_format(spark: SparkSession) -> str:
    """Return the Avro data source name. Spark ships the format, but only ``spark-avro`` registers its short name."""
    return (
        "avro"
        if has_avro_package(spark)
        else "org.apache.spark.sql.avro.AvroFileFormat"
    )
