"""Tests for Avro serialization, the JDBC metrics table and Kafka record conversion."""

import json
from contextlib import nullcontext
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from matinee import schemas
from matinee.sources import avro, database, log
from matinee.sources.database import MetricsDatabase
from tests.support import (
    parse_utc,
    make_df,
    collect_normalized_rows,
    make_message_value,
)

DAY, NEXT_DAY = date(2025, 3, 1), date(2025, 3, 2)
# Daylight saving time starts on this date in the session time zone, skipping an hour.
EARLY = parse_utc("2025-03-09T02:30:00.000001")
LATE = parse_utc("2025-03-09T06:00:00")


def test_upsert_replaces_only_matching_keys(spark):
    metrics_db = MetricsDatabase.in_process(spark)
    unchanged_rows = [
        (DAY, name, json.dumps("x" * 40_000), LATE)
        for name in ("DAU", "dau ", "dau $", "\U0001f3ac" * 100)
    ]
    upsert_rows = [(DAY, "dau", "4.0", EARLY), (NEXT_DAY, "dau", "2.0", EARLY)]
    metrics_db.upsert(
        make_df(spark, [*unchanged_rows, (DAY, "dau", "3.0", LATE)], schemas.METRIC)
    )
    for _ in range(2):
        metrics_db.upsert(make_df(spark, upsert_rows, schemas.METRIC))
        assert collect_normalized_rows(metrics_db.read()) == sorted(
            unchanged_rows + upsert_rows
        )


def test_failed_upsert_is_attempted_three_times_and_leaves_table_unchanged(
    spark, monkeypatch
):
    retry_delays = []
    metrics_db = MetricsDatabase.in_process(spark)
    monkeypatch.setattr(database, "sleep", retry_delays.append)
    with pytest.raises(Exception, match="NULL"):
        metrics_db.upsert(
            make_df(
                spark,
                [(DAY, "dau", "1", LATE), (DAY, "no value", None, LATE)],
                schemas.METRIC,
            )
        )
    assert retry_delays == [1, 2]
    assert metrics_db.read().isEmpty()


def test_upsert_retry_succeeds_once_database_is_available(spark, monkeypatch):
    setup_db = MetricsDatabase.in_process(spark)
    metrics_db = MetricsDatabase(spark, setup_db.url.removesuffix(";create=true"))
    monkeypatch.setattr(
        database, "sleep", lambda _: setup_db.upsert(make_df(spark, [], schemas.METRIC))
    )
    metrics_db.upsert(make_df(spark, [(DAY, "dau", "1", LATE)], schemas.METRIC))
    assert collect_normalized_rows(metrics_db.read()) == [(DAY, "dau", "1", LATE)]


def test_postgresql_upsert_creates_jsonb_table_with_primary_key_and_merges_once(
    spark, monkeypatch
):
    connection, jdbc_write = Mock(), Mock()
    connection.getMetaData().getTables().next.return_value = False
    monkeypatch.setattr(
        MetricsDatabase, "_connection", lambda _: nullcontext(connection)
    )
    monkeypatch.setattr(DataFrameWriter, "jdbc", jdbc_write)
    # The URL is a placeholder; no connection is opened.
    MetricsDatabase(spark, "jdbc:postgresql://host/db").upsert(
        make_df(spark, [], schemas.METRIC), waits=()
    )

    staging_table = jdbc_write.call_args.args[1]
    statements = [
        " ".join(call.args[0].split())
        for call in connection.createStatement().execute.call_args_list
    ]
    columns_ddl = (
        '( metric_date DATE NOT NULL, metric_name VARCHAR(100) NOT NULL, "value" {} NOT NULL,'
        " computed_at TIMESTAMP NOT NULL DEFAULT (now() AT TIME ZONE 'UTC'), PRIMARY KEY (metric_date, metric_name) )"
    )
    assert statements == [
        f"CREATE TABLE metrics {columns_ddl.format('JSONB')}",
        f"CREATE TABLE {staging_table} {columns_ddl.format('TEXT')}",
        f"MERGE INTO metrics t USING {staging_table} s ON t.metric_date = s.metric_date AND t.metric_name = s.metric_name"
        ' WHEN MATCHED THEN UPDATE SET "value" = CAST(s."value" AS JSONB), computed_at = s.computed_at'
        ' WHEN NOT MATCHED THEN INSERT (metric_date, metric_name, "value", computed_at)'
        ' VALUES (s.metric_date, s.metric_name, CAST(s."value" AS JSONB), s.computed_at)',
        f"DROP TABLE {staging_table}",
    ]


@pytest.mark.parametrize(
    ("url", "table"),
    [("jdbc:derby:memory:x", "a; DROP TABLE b"), ("jdbc:other:x", "metrics")],
)
def test_rejects_unsafe_table_names_and_unsupported_databases(spark, url, table):
    with pytest.raises(ValueError):
        MetricsDatabase(spark, url, table)


def test_kafka_records_preserve_send_order_per_key(spark):
    messages = [
        (request_id, index, "u", f"{request_id}.{index}")
        for request_id in (2, 10, 1)
        for index in (1, 0)
    ]
    schema = (
        "request_id long, element_index int, message_key string, message_value string"
    )
    records_df = log.to_kafka_records(make_df(spark, messages, schema))
    assert records_df.columns == ["key", "value"]
    assert [row.value for row in records_df.collect()] == [
        "1.0",
        "1.1",
        "2.0",
        "2.1",
        "10.0",
        "10.1",
    ]


def test_converts_kafka_records_to_log_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = log.from_kafka_records(
        make_df(spark, [(None, "é".encode(), "t", 2, 7, LATE)], schema)
    )
    assert messages_df.schema == schemas.MESSAGE
    assert collect_normalized_rows(messages_df) == [(7, 2, LATE, None, "é")]


def test_extracts_avro_payload_only_when_header_matches(spark):
    valid_header = bytes([0, 0, 0, 1, 2])
    wrong_schema_header = bytes([0, 0, 0, 1, 3])
    wrong_magic_header = bytes([1, 0, 0, 1, 2])
    values = [
        valid_header + b"record",
        wrong_schema_header + b"record",
        wrong_magic_header + b"record",
        valid_header[:3],
        None,
    ]
    actual_df = make_df(spark, [(value,) for value in values], "value binary").select(
        avro.extract_payload(col("value"), 258)
    )
    assert [row[0] for row in actual_df.collect()] == [
        b"record",
        None,
        None,
        None,
        None,
    ]


def test_json_message_round_trips_through_avro(spark):
    if not avro.has_avro_package(spark):
        pytest.skip("needs the spark-avro package")
    input_json = make_message_value(progress_seconds=5)
    message = avro.message_from_json(lit(input_json), schema_id=258)
    encoded, decoded_json = (
        spark.range(1)
        .select(message, avro.message_to_json(message, schema_id=258))
        .first()
    )
    assert encoded.startswith(bytes([0, 0, 0, 1, 2]))
    assert json.loads(decoded_json) == json.loads(input_json)
