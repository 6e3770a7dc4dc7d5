"""Tests for routing log messages by payload format."""

import pytest

from matinee import schemas
from matinee.cli import main
from tests.support import parse_utc, make_df, collect_normalized_rows

RAW_MESSAGE_SCHEMA = schemas.MESSAGE[:-1].add("message_value", "binary")

# All payloads are synthetic, including the malformed ones.
MESSAGE_VALUES = [
    b"\0\0\0\1\2\xff\xfe\0",
    b' \t\r\n{"title": "\xc3\xa9\xff',
    b"\0\xff\xff\xff\xffx",
    b"\0\0\0\1\2",
    b"\0",
    b"\x0b{}",
    b"[\n{}]",
    b"",
    None,
]


@pytest.fixture
def log(spark):
    rows = [
        (offset, 0, parse_utc("2025-03-01"), "key", value)
        for offset, value in enumerate(MESSAGE_VALUES)
    ]
    return make_df(spark, [*rows, rows[0]], RAW_MESSAGE_SCHEMA)


def assert_routed(warehouse):
    payload_columns = "log_offset", "message_key", "payload"
    assert (
        collect_normalized_rows(warehouse.avro_payloads.read().select(*payload_columns))
        == [(0, "key", b"\xff\xfe\0")] * 2
    )
    assert collect_normalized_rows(
        warehouse.json_payloads.read().select(*payload_columns)
    ) == [(1, "key", MESSAGE_VALUES[1])]
    quarantined = warehouse.unroutable_messages.read().select(
        "log_offset", "reason", "schema_id", "message_value"
    )
    assert collect_normalized_rows(quarantined) == [
        (2, "foreign_schema", 2**32 - 1, MESSAGE_VALUES[2]),
        *((offset, "cut_off", None, MESSAGE_VALUES[offset]) for offset in (3, 4)),
        *((offset, "unknown", None, MESSAGE_VALUES[offset]) for offset in (5, 6, 7, 8)),
    ]


def test_route_command_preserves_non_utf8_bytes(spark, log, warehouse, tmp_path):
    log.write.parquet(str(tmp_path / "log"))
    main(
        [
            "route",
            str(tmp_path / "log"),
            "--schema-id",
            "258",
            "--warehouse",
            warehouse.root,
        ],
        spark,
    )
    assert_routed(warehouse)
