"""Validation of raw publishing requests and their conversion to events.

A request body is one JSON element or an array of them. Each body is validated within its own row, so neither
element-level nor batch-level validation needs a shuffle.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    sha1,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    zip_with,
)

from matinee.functions import strict_json
from matinee.functions.times import format_iso_time
from matinee.schemas import (
    DEVICE_TYPES,
    EVENT_TYPES,
    QUEUED_EVENT,
    REQUEST,
    REQUEST_FIELDS,
)

UNREADABLE_BODY = "body"
NOT_AN_OBJECT = "element"


def with_elements(requests: DataFrame) -> DataFrame:
    """Add an ``elements`` array with each element's typed fields, its ``errors`` and, if invalid, its JSON text.

    The array is null if the body is not JSON. Most bodies are simple and valid, and take a fast path that skips
    the per-field JSON type checks.
    """
    simple, body = col("_plain"), col("body")
    all_valid = forall(
        simple,
        lambda fields: coalesce(
            reduce(and_, _text_validation_rules(fields).values()), lit(False)
        ),
    )
    fast_path = transform(
        simple,
        lambda fields: _element_struct(fields, lit(""), lit(None).cast("string")),
    )
    quoted = coalesce(_extract_elements(col("_spelled")), array())
    slow_path = transform(
        zip_with(_extract_elements(col("_json")), quoted, _extract_members),
        _validate_element,
    )
    return (
        requests.withColumn(
            "_plain", strict_json.parse_simple_objects(body, REQUEST_FIELDS)
        )
        .withColumn("_plain", when(all_valid, simple))
        .transform(strict_json.with_parsed, when(simple.isNull(), body), "_json")
        .withColumn(
            "_spelled",
            when(isnotnull("_json"), try_parse_json(strict_json.quote_numbers(body))),
        )
        .withColumn("elements", coalesce(fast_path, slow_path))
        .drop("_plain", "_json", "_spelled")
    )


def _extract_elements(parsed: Column) -> Column:
    return when(parsed.isNotNull(), coalesce(strict_json.items(parsed), array(parsed)))


def _element_struct(fields: Column, errors: Column, text: Column) -> Column:
    return struct(
        fields.alias("fields"), errors.alias("errors"), text.alias("element_text")
    )


def _text_validation_rules(fields: Column) -> dict[str, Column]:
    """Return the validation rule for each string field. Values that were not JSON strings are null in ``fields``."""
    return {
        "user_id": fields.user_id.isNotNull(),
        "movie_id": fields.movie_id.isNotNull(),
        "event_type": fields.event_type.isin(*EVENT_TYPES),
        "device_type": fields.device_type.isin(*DEVICE_TYPES),
        "session_id": fields.session_id.isNotNull(),
    }


def _extract_members(value: Column, spelled: Column) -> Column:
    string_fields = [
        name for name in REQUEST_FIELDS.names if name != "progress_seconds"
    ]
    return struct(
        value.alias("value"),
        strict_json.extract_fields(value, string_fields, ["progress_seconds"]).alias(
            "found"
        ),
        try_variant_get(spelled, "$.progress_seconds", "string").alias(
            "progress_digits"
        ),
    )


def _validate_element(element: Column) -> Column:
    fields = element["found"]
    progress = strict_json.as_lenient_int(
        fields.progress_seconds, element["progress_digits"]
    )
    has_valid_progress = (
        strict_json.is_missing_or_null(fields.progress_seconds) | progress.isNotNull()
    )
    rules = _text_validation_rules(fields) | {"progress_seconds": has_valid_progress}
    invalid_fields = concat_ws(
        ",", *(when(rule, None).otherwise(name) for name, rule in rules.items())
    )

    def build_result(errors: Column) -> Column:
        text = when(errors != "", to_json(element["value"]))
        return _element_struct(
            fields.withField("progress_seconds", progress), errors, text
        )

    # Wrap the errors in a single-element array so that the rules are evaluated only once.
    return transform(
        array(when(fields.isNull(), NOT_AN_OBJECT).otherwise(invalid_fields)),
        build_result,
    )[0]


def element_validation_results(validated: DataFrame) -> DataFrame:
    """Explode the output of ``with_elements`` into one row per element. An unparseable body counts as one element.

    ``element_text`` is an invalid element re-serialized after parsing. The raw payload is in ``body``, which is
    set only on a request's first invalid element.
    """
    is_unparseable = col("element").isNull()
    return validated.select(
        "request_id",
        "body",
        coalesce(array_position(_invalid_flags(), True) - 1, lit(0)).alias(
            "first_invalid_index"
        ),
        posexplode(coalesce("elements", array(lit(None)))).alias(
            "element_index", "element"
        ),
    ).select(
        "request_id",
        "element_index",
        "element.fields.*",
        when(is_unparseable, UNREADABLE_BODY)
        .otherwise(col("element.errors"))
        .alias("errors"),
        when(is_unparseable, col("body"))
        .otherwise(col("element.element_text"))
        .alias("element_text"),
        when(col("element_index") == col("first_invalid_index"), col("body")).alias(
            "body"
        ),
    )


def _invalid_flags() -> Column:
    return transform("elements", lambda element: element.errors != "")


def _is_accepted() -> Column:
    return coalesce(~array_contains(_invalid_flags(), True), lit(False))


def request_validation_results(validated: DataFrame) -> DataFrame:
    """Summarize the output of ``with_elements`` per request. Any invalid element rejects the whole request."""
    return validated.withColumn("invalid", _invalid_flags()).selectExpr(
        "request_id",
        "array_size(invalid) AS element_count",
        "array_size(array_remove(invalid, false)) AS invalid_count",
        "CAST(nullif(array_position(invalid, true), 0) - 1 AS int) AS first_invalid_index",
        "coalesce(NOT array_contains(invalid, true), false) AS accepted",
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw body and a ``reason`` describing the first validation error."""
    index = (array_position(_invalid_flags(), True) - 1).cast("int")
    first_error = concat(
        lit("element "), index, lit(": invalid "), get("elements", index)["errors"]
    )
    reason = coalesce(first_error, lit("body is not JSON"))
    return validated.filter(~_is_accepted()).select(
        *REQUEST.names, reason.alias("reason")
    )


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return one wire-format event per element of each accepted request, with an event id and arrival timestamp."""
    elements = when(_is_accepted(), col("elements.fields"))
    return (
        validated.select(
            "request_id",
            "received_at",
            posexplode(elements).alias("element_index", "fields"),
        )
        .select("*", "fields.*")
        .withColumns(
            {"event_id": _event_id(), "time_text": format_iso_time("received_at")}
        )
        .select("request_id", "element_index", "received_at", *QUEUED_EVENT.names)
    )


def _event_id() -> Column:
    """Derive a name-based UUID from the element's position, so that a retried task or run generates the same id."""
    digest = sha1(
        concat_ws("/", "request_id", unix_micros("received_at"), "element_index")
    )
    return regexp_replace(
        digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )
