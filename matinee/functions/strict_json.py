"""Strict JSON parsing that runs entirely in the JVM.

``from_json`` coerces the number 1 to the string "1" and ignores anything after the first value, so it is only used on
simple input prevalidated by a regex. Variants preserve each value's JSON type and can be used to validate any input.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    is_variant_null,
    length,
    lit,
    map_keys,
    regexp_extract,
    regexp_replace,
    rtrim,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

# Spark's parser ignores trailing content. To detect it, the input is wrapped in an array with this unguessable
# sentinel, which parses as the second element only if the input is exactly one JSON value.
_END_SENTINEL = uuid.uuid4().hex

# JSON token patterns. All quantifiers are possessive, so matching takes linear time and constant stack space.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SHORT_INTEGER = r"(?:0|-?[1-9]\d{0,8}+)"


def _delimited_list_pattern(opening: str, item: str, closing: str) -> str:
    return f"{opening}{_SPACE}{item}(?:{_SPACE},{_SPACE}{item})*+{_SPACE}{closing}"


def parse_simple_objects(text: Column, schema: StructType) -> Column:
    """Parse a simple JSON object, or an array of them, into an array of ``schema``; return null for other input.

    An object is simple if its integer fields are null or have at most nine digits and all other fields are strings.
    """
    int_fields = "|".join(
        field.name for field in schema if field.dataType == IntegerType()
    )
    colon = f"{_SPACE}:{_SPACE}"
    field_pattern = rf'"(?:(?!(?:{int_fields})")\w++"{colon}{_STRING}|(?:{int_fields})"{colon}(?:null|{_SHORT_INTEGER}))'
    object_pattern = _delimited_list_pattern(r"\{", field_pattern, r"\}")
    array_pattern = _delimited_list_pattern(r"\[", object_pattern, r"\]")
    return from_json(
        when(
            text.rlike(rf"\A{_SPACE}(?:{object_pattern}|{array_pattern}){_SPACE}\z"),
            text,
        ),
        ArrayType(schema),
    )


def with_parsed(rows: DataFrame, text: Column | str, name: str) -> DataFrame:
    """Parse ``text`` into the variant column ``name``, which is null unless the input is exactly one JSON value.

    Duplicate keys resolve to the last value. Spark only supports this through a session config, which this
    function enables as a side effect.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    is_single_value = try_variant_get(name, "$[1]", "string") == _END_SENTINEL
    return rows.withColumn(name, wrapped).withColumn(
        name, when(is_single_value, try_variant_get(name, "$[0]", "variant"))
    )


def extract_fields(
    value: Column, texts: Sequence[str] = (), others: Sequence[str] = ()
) -> Column:
    """Extract fields of a JSON object into a struct; return null if ``value`` is not an object.

    Fields in ``texts`` become strings, or null if they are not JSON strings. Fields in ``others`` remain variants.
    """

    def build_struct_ddl(text_type: str) -> str:
        fields = [
            *(f"{name}: {text_type}" for name in texts),
            *(f"{name}: variant" for name in others),
        ]
        return f"struct<{', '.join(fields)}>"

    # Any JSON value can be cast to string, but only a JSON string can be cast to binary.
    return value.try_cast(build_struct_ddl("binary")).cast(build_struct_ddl("string"))


def count_fields(value: Column) -> Column:
    """Return the number of fields in a JSON object, or null if ``value`` is not an object."""
    return array_size(map_keys(value.try_cast("map<string, variant>")))


def items(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null if ``value`` is not an array."""
    return value.try_cast("array<variant>")


def is_missing_or_null(value: Column) -> Column:
    """Return whether a field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def as_number(value: Column) -> Column:
    """Cast a JSON number to double; return null for any other value."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def as_integer(value: Column, sql_type: str) -> Column:
    """Cast a JSON integer (no fraction or exponent) to ``sql_type``; return null on overflow or for other values."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(sql_type))


def quote_numbers(text: Column) -> Column:
    """Quote every number in valid JSON to preserve its digits; return null if no number could lose precision.

    Only numbers with an exponent or more than 38 digits are parsed as doubles.
    """
    quoted = regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"|(-?\d[-+.\deE]*+)', '"$1$2"')
    return when(text.rlike(rf":{_SPACE}-?(?:[.\d]++[eE]|[.\d]{{38}})"), quoted)


def as_lenient_int(value: Column, number_text: Column) -> Column:
    """Parse a 32-bit integer written as ``5``, ``5.0``, ``5e0`` or ``"5"``; return null for anything else.

    ``number_text`` is the same field from ``quote_numbers``, used to distinguish values like ``1e-400`` from 0.
    """
    # A variant renders 5.0 as 5, so only doubles need the original text.
    has_only_digits = value.try_cast("string").rlike(r"\A-?\d+\z")
    is_whole = when(
        schema_of_variant(value) == "DOUBLE", _is_whole_number(number_text)
    ).otherwise(has_only_digits)
    return when(is_whole, value.try_cast("int"))


def _is_whole_number(number_text: Column) -> Column:
    """Return whether a numeric string has no nonzero fractional digits once its exponent is applied."""
    integer_part, fraction, exponent = (
        regexp_extract(number_text, r"(\d+)\.?(\d*)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    trimmed_length = length(rtrim(concat(integer_part, fraction), lit("0")))
    return (trimmed_length == 0) | (
        trimmed_length - length(integer_part) <= zeroifnull(exponent.try_cast("double"))
    )
