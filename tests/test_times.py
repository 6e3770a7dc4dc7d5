"""Timestamp functions use UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql.functions import col

from matinee.functions import times
from matinee.operators import calendar
from tests.support import parse_utc, make_df

ISO_TIMESTAMP_CASES = {
    "2025-03-09T02:30:00": "2025-03-09T02:30:00",
    "2025-03-01T23:59:59.999999999Z": "2025-03-01T23:59:59",
    "2025-03-02T01:30:00+03:00": "2025-03-01T22:30:00",
    "2025-03-01T20:00:00.5-08:00": "2025-03-02T04:00:00",
    "2024-02-29T00:00:00+18:00": "2024-02-28T06:00:00",
    "1969-12-31T23:59:59.9-00:00": "1969-12-31T23:59:59",
    "0001-01-01T00:00:00Z": "0001-01-01T00:00:00",
    "9999-12-31T23:59:59Z": "9999-12-31T23:59:59",
}

INVALID_TIMESTAMP_STRINGS = [
    None,
    "",
    "1741213965",
    "2025-03-01",
    "2025-03-01 10:00:00",
    "2025-03-01t10:00:00z",
    " 2025-03-01T10:00:00Z",
    "2025-03-01T10:00:00Z\n",
    "2025-03-01T10:00:00.Z",
    "2025-03-01T10:00:00.1234567890Z",
    "2025-03-01T10:00:00+0300",
    "2025-03-01T10:00:00+18:01",
    "2025-03-01T10:00:00+03:60",
    "2025-02-29T10:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01T23:59:60Z",
    "٢٠٢٥-03-01T10:00:00Z",
    "0000-01-01T00:00:00Z",
    "9999-12-31T23:59:59-01:00",
]


def test_iso_parser_accepts_only_valid_iso_timestamps(spark):
    expected = {
        text: parse_utc(utc_text) for text, utc_text in ISO_TIMESTAMP_CASES.items()
    } | dict.fromkeys(INVALID_TIMESTAMP_STRINGS)
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    parsed_rows = (
        input_df.withColumn("time", times.parse_iso_time(col("text")))
        .toArrow()
        .to_pylist()
    )
    assert {row["text"]: row["time"] for row in parsed_rows} == expected


def test_fallback_formats_are_parsed_as_utc_and_day_first(spark):
    valid_inputs = [
        "1741487400",
        "1741487400999",
        "2025-03-09 02:30",
        "09/03/2025 02:30:00",
        "09.03.2025 02:30",
    ]
    invalid_inputs = [
        None,
        "",
        "soon",
        "02:30:00",
        "20250309",
        "30/02/2025 02:30",
        "03/25/2025 02:30",
        "-174148740",
    ]
    expected = dict.fromkeys(
        [*valid_inputs, "20250309023000"], parse_utc("2025-03-09T02:30:00")
    ) | dict.fromkeys(invalid_inputs)
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    parsed_rows = (
        input_df.withColumn("time", times.parse_fallback_time(col("text")))
        .toArrow()
        .to_pylist()
    )
    assert {row["text"]: row["time"] for row in parsed_rows} == expected


def test_iso_format_date_and_hour_match_python(spark):
    timestamps = [
        parse_utc(text)
        for text in (
            "2025-03-09T02:30:00",
            "2025-11-02T01:30:00.000017",
            "1969-12-31T23:59:59.25",
        )
    ]
    input_df = make_df(spark, [(ts,) for ts in timestamps], "time timestamp")
    actual = input_df.select(
        times.format_iso_time("time"), times.utc_date("time"), times.hour_of_day("time")
    ).collect()
    assert actual == [
        (ts.isoformat(timespec="microseconds"), ts.date(), ts.hour) for ts in timestamps
    ]


def test_shift_dates_drops_out_of_range_dates():
    assert calendar.shift_dates([date.min, date.max], (-1, 1)) == {
        date(1, 1, 2),
        date(9999, 12, 30),
    }
