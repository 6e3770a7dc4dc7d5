"""Requests and messages are validated as strict JSON. The corrupted payloads are synthetic test data."""

import json
import random
import re
import uuid
from decimal import Decimal

import pytest

from matinee import schemas
from matinee.operators import messages, requests
from tests.odd_data import EDGE_CASE_IDS
from tests.support import (
    ABSENT,
    parse_utc,
    make_request_element,
    make_df,
    get_physical_plan,
    collect_normalized_rows,
    make_message_value,
)

NOW = parse_utc("2025-03-03T09:05:00")


def validate_request_bodies(spark, bodies):
    return requests.with_elements(
        make_df(
            spark, [(n, NOW, body) for n, body in enumerate(bodies)], schemas.REQUEST
        )
    )


def with_progress(text):
    return json.dumps(make_request_element(progress_seconds="?")).replace('"?"', text)


def test_progress_accepts_whole_numbers_in_int32_range(spark):
    accepted = {
        "null": None,
        "-1": -1,
        '"5"': 5,
        '"-007"': -7,
        "5.0": 5,
        "5e2": 500,
        "-2147483648": -(2**31),
    }
    rejected = [
        "1.5",
        '"abc"',
        '""',
        '" 5"',
        '"+5"',
        '"5.0"',
        "2147483648",
        '"2147483648"',
        "1e400",
        "true",
        "[5]",
    ]
    accepted |= {"0e-400": 0, "-1.50E+1": -15, "1200e-2": 12, "5." + "0" * 50: 5}
    rejected += [
        "5.000000000000000000001",
        "1" + "0" * 50,
        "1e-400",
        "5.0000000000000000001e0",
        f"5.{1:050}",
        '"5e0"',
    ]
    results = requests.element_validation_results(
        validate_request_bodies(spark, map(with_progress, [*accepted, *rejected]))
    ).collect()
    assert [(row.errors, row.progress_seconds) for row in results] == [
        *(("", value) for value in accepted.values()),
        *[("progress_seconds", None)] * len(rejected),
    ]


def test_errors_list_every_invalid_field(spark):
    valid_body = json.dumps(make_request_element())
    expected = {
        json.dumps(make_request_element(user_id="", event_id=7, timestamp="never")): "",
        json.dumps(
            make_request_element(user_id=1, session_id=ABSENT, movie_id=None)
        ): "user_id,movie_id,session_id",
        json.dumps(
            make_request_element(event_type="INVALID_TYPE", device_type="TV ")
        ): "event_type,device_type",
        valid_body.replace("user_id", "USER_ID"): "user_id",
        valid_body.replace("user_id", "user\\u005fid"): "",
        valid_body.replace("{", '{"user_id": 1, "extra": {"a": 1, "a": 2}, '): "",
        valid_body.replace("}", ', "user_id": null}'): "user_id",
        f" \n{valid_body}\t": "",
        json.dumps(valid_body): "element",
        f"[[{valid_body}]]": "element",
        "null": "element",
        with_progress("NaN"): "body",
        **dict.fromkeys(
            [
                f"{valid_body}]",
                f"{valid_body},{valid_body}",
                f'{valid_body},"x"]',
                f"[{valid_body},]",
            ],
            "body",
        ),
    }
    results = requests.element_validation_results(
        validate_request_bodies(spark, expected)
    ).collect()
    assert dict(zip(expected, (row.errors for row in results), strict=True)) == expected


def _reference_validate(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_errors(element):
        if not isinstance(element, dict):
            return "element"
        progress = element.get("progress_seconds")
        if isinstance(progress, str) and re.fullmatch("-?[0-9]+", progress):
            progress = Decimal(progress)
        field_validity = {
            name: isinstance(element.get(name), str)
            for name in schemas.REQUEST_FIELDS.names
        } | {
            "event_type": element.get("event_type") in schemas.EVENT_TYPES,
            "device_type": element.get("device_type") in schemas.DEVICE_TYPES,
            "progress_seconds": progress is None
            or (
                isinstance(progress, Decimal)
                and -(2**31) <= progress < 2**31
                and progress == int(progress)
            ),
        }
        return ",".join(
            name for name, is_valid in field_validity.items() if not is_valid
        )

    try:
        parsed = json.loads(
            body, parse_constant=reject_constant, parse_int=Decimal, parse_float=Decimal
        )
    except ValueError:
        return ["body"]
    return [
        get_errors(element)
        for element in (parsed if isinstance(parsed, list) else [parsed])
    ]


def corrupt_text(text, rng):
    """Return ``text`` with up to two characters inserted, replaced or removed, mostly near its end."""
    for _ in range(rng.randrange(3)):
        index = len(text) - int(rng.random() ** 3 * len(text))
        text = (
            text[:index]
            + rng.choice(["", *"[]{},:\"\\'-+.e09 \n\0/é"])
            + text[index + rng.randrange(2) :]
        )
    return text


def test_fuzzed_body_validation_matches_reference_validator(spark):
    rng, bodies = random.Random(1), []
    for _ in range(5_000):
        elements = [
            make_request_element(progress_seconds=rng.choice([12, "34", 5.0, None]))
            for _ in range(rng.randrange(3))
        ]
        bodies.append(
            corrupt_text(
                json.dumps(elements[0] if len(elements) == 1 else elements), rng
            )
        )
    expected = [
        (n, *result)
        for n, body in enumerate(bodies)
        for result in enumerate(_reference_validate(body))
    ]
    results_df = requests.element_validation_results(
        validate_request_bodies(spark, bodies)
    )
    assert (
        collect_normalized_rows(
            results_df.select("request_id", "element_index", "errors")
        )
        == expected
    )


def _reference_decode(text):
    try:
        parsed = json.loads(text)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "not_object", *[None] * 8
    *string_fields, progress = [parsed.get(name) for name in schemas.WIRE_EVENT.names]
    is_int32 = type(progress) is int and -(2**31) <= progress < 2**31
    if all(isinstance(field, str) for field in string_fields) and (
        progress is None or is_int32
    ):
        # An unpaired surrogate cannot be encoded as UTF-8 and is replaced with a question mark.
        return (
            "ok",
            *(field.encode(errors="replace").decode() for field in string_fields),
            progress,
        )
    return "bad_field", *[None] * 8


def test_fuzzed_message_decoding_matches_reference_decoder(spark):
    rng = random.Random(1)
    progress_values = [0, -7, 999_999_999, 2**31 - 1, None]
    payloads = [
        corrupt_text(
            make_message_value(
                user_id=rng.choice(EDGE_CASE_IDS),
                progress_seconds=rng.choice(progress_values),
            ),
            rng,
        )
        for _ in range(5_000)
    ]
    decoded_df = messages.decode(
        make_df(spark, list(enumerate(payloads)), "number int, message_value string")
    )
    assert collect_normalized_rows(decoded_df.drop("message_value")) == [
        (n, *_reference_decode(text)) for n, text in enumerate(payloads)
    ]


def test_large_well_formed_bodies_are_accepted(spark):
    bodies = [
        json.dumps([make_request_element()] * 20_000),
        json.dumps(make_request_element(user_id='"é' * 100_000)),
    ]
    results_df = requests.request_validation_results(
        validate_request_bodies(spark, bodies)
    )
    assert collect_normalized_rows(
        results_df.select("request_id", "element_count", "accepted")
    ) == [(0, 20_000, True), (1, 1, True)]


def test_body_parsing_keeps_last_value_of_duplicate_json_keys(spark):
    body = json.dumps(make_request_element(progress_seconds=None)).replace(
        "{", '{"user_id": "first", "progress_seconds": 5, '
    )
    events_df = requests.get_accepted_events(validate_request_bodies(spark, [body]))
    assert collect_normalized_rows(events_df.select("user_id", "progress_seconds")) == [
        ("u", None)
    ]


def test_one_invalid_element_rejects_entire_request(spark):
    bodies = [
        json.dumps([make_request_element(), make_request_element(device_type="WATCH")]),
        "[]",
        "{",
        json.dumps([make_request_element()] * 2),
    ]
    validated_df = validate_request_bodies(spark, bodies)
    assert collect_normalized_rows(
        requests.get_rejected_requests(validated_df).select("body", "reason")
    ) == [
        (bodies[0], "element 1: invalid device_type"),
        ("{", "body is not JSON"),
    ]
    assert collect_normalized_rows(
        requests.get_accepted_events(validated_df).select("request_id", "element_index")
    ) == [(3, 0), (3, 1)]


def test_events_get_unique_deterministic_ids_and_arrival_timestamps(spark):
    bodies = [
        json.dumps(
            [make_request_element(event_id="mine", timestamp="2001-01-01T00:00:00Z")]
            * 12
        )
    ] * 12
    first_run, second_run = (
        requests.get_accepted_events(validate_request_bodies(spark, bodies)).collect()
        for _ in range(2)
    )
    assert first_run == second_run
    assert len({row.event_id for row in first_run}) == 144
    assert {uuid.UUID(row.event_id).version for row in first_run} == {5}
    assert {row.time_text for row in first_run} == {"2025-03-03T09:05:00.000000+00:00"}


def test_encode_decode_round_trip(spark, odd_dir):
    queued_df = spark.read.parquet(f"{odd_dir}/queued_events.parquet")
    encoded_df = messages.encode(queued_df)
    assert collect_normalized_rows(
        messages.decode(encoded_df).select(*queued_df.columns)
    ) == collect_normalized_rows(queued_df)
    for key, value in encoded_df.collect():
        assert list(json.loads(value)) == schemas.WIRE_EVENT.names
        assert json.loads(value)["user_id"] == key


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        (make_message_value(event_type="UNLISTED", progress_seconds=-(2**31)), None),
        (make_message_value(progress_seconds=5.0), "bad_field"),
        (make_message_value(progress_seconds="5"), "bad_field"),
        (make_message_value(event_id=ABSENT), "bad_field"),
        (f"[{make_message_value()}]", "not_object"),
        (make_message_value(timestamp="yesterday"), "bad_time"),
    ],
)
def test_invalid_message_keeps_payload_and_gets_rejection_reason(spark, value, reason):
    decoded_row = messages.to_events(
        make_df(spark, [(0, 0, NOW, "u", value)], schemas.MESSAGE)
    ).first()
    assert (decoded_row.reason, decoded_row.message_value) == (
        reason,
        value if reason else None,
    )


def test_filtering_decoded_messages_does_not_reparse_json(spark, odd_dir):
    valid_df = messages.to_events(
        spark.read.parquet(f"{odd_dir}/event_messages.parquet")
    ).filter("reason IS NULL")
    assert get_physical_plan(valid_df).count("parseJson") == 1
