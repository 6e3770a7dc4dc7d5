"""Detect whether a message is JSON or framed Avro from its leading bytes, without decoding it.

A frame consists of a zero magic byte, a four-byte big-endian schema registry id, and a payload.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, lit, octet_length, substr, substring, when

AVRO = "avro"
JSON = "json"
FOREIGN_SCHEMA = "foreign_schema"
TRUNCATED = "cut_off"
UNKNOWN = "unknown"

HEADER_BYTES = 5


def with_route(messages: DataFrame, schema_id: int) -> DataFrame:
    """Add each message's ``route`` and, where applicable, its frame's ``schema_id`` and the ``payload`` to decode.

    ``message_value`` may be string or binary and is returned as binary. A frame with a different schema id is
    routed to ``FOREIGN_SCHEMA``, and one without a payload to ``TRUNCATED``. Nulls and values that start with
    neither a frame nor a JSON object are ``UNKNOWN``.
    """
    value = col("message_value")
    route = col("route")
    actual_id = col("schema_id")
    has_magic_byte = substring(value, 1, 1) == lit(bytes(1))
    has_json_prefix = value.cast("string").rlike(r"\A[ \t\n\r]*+\{")
    header_id = conv(F.hex(substring(value, 2, HEADER_BYTES - 1)), 16, 10).cast("long")
    route_expr = (
        when(actual_id == schema_id, AVRO)
        .when(actual_id.isNotNull(), FOREIGN_SCHEMA)
        .when(has_magic_byte, TRUNCATED)
        .when(has_json_prefix, JSON)
        .otherwise(UNKNOWN)
    )
    avro_payload = substr(value, lit(HEADER_BYTES + 1))
    return (
        messages.withColumn("message_value", value.cast("binary"))
        .withColumn(
            "schema_id",
            when(has_magic_byte & (octet_length(value) > HEADER_BYTES), header_id),
        )
        .withColumn("route", route_expr)
        .withColumn(
            "payload", when(route == AVRO, avro_payload).when(route == JSON, value)
        )
    )
