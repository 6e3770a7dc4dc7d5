"""End-to-end CLI tests, from request ingestion to metrics."""

import json

import pytest

from matinee.cli import main
from matinee.plans import serving_sql
from matinee.sources.database import MetricsDatabase
from tests.support import (
    assert_results_equal,
    make_request_element,
    collect_normalized_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def matinee(spark, warehouse, capsys):
    def run_cli(*args):
        main([*map(str, args), "--warehouse", warehouse.root], spark)
        return capsys.readouterr().out

    return run_cli


def test_publish_and_consume_produce_expected_metrics(matinee, odd_dir, warehouse):
    for _ in range(2):
        matinee("publish", f"{odd_dir}/event_requests.parquet")
        matinee("consume", "--once")
    expected = run_sql(
        f"SELECT * FROM ({serving_sql.METRICS_OF_REQUESTS}) WHERE processed > 0",
        odd_dir,
    )
    assert_results_equal(warehouse.dashboard(), expected)
    assert "2025-04-03" in matinee("metrics", "--rows", 1)
    assert "2025-04-03" in matinee("view", "daily_totals", "--once")
    assert "bad_field" in matinee("health", "--once")
    event_id = warehouse.receipts.read().first().event_id
    assert event_id in matinee("events", "--id", event_id)


def test_load_aggregate_export_and_compact_commands(
    matinee, spark, odd_dir, warehouse, tmp_path
):
    matinee("load", f"{odd_dir}/movie_events.parquet")
    matinee("append", f"{odd_dir}/queued_events.parquet")
    assert "events/version" not in matinee("compact")
    matinee("append", f"{odd_dir}/queued_events.parquet", "--batch", "again")
    matinee("export-avro", tmp_path / "avro")
    daily_counts = collect_normalized_rows(
        warehouse.events.read().groupBy("event_date").count()
    )
    matinee("append", tmp_path / "avro", "--avro", "--only-new")
    assert "events/version=3/event_date=2025-03-" in matinee("compact", "--rollups")

    expected = [{"date": str(day), "processed": count} for day, count in daily_counts]
    assert (
        json.loads(matinee("aggregate", "--date", "2025-02-01"))["dates"]
        == expected[:1]
    )
    assert (
        json.loads(matinee("backfill", "2025-03-08", "2025-03-09"))["dates"]
        == expected[1:3]
    )
    assert json.loads(matinee("refresh", "--once"))["dates"] == expected
    assert json.loads(matinee("refresh", "--once"))["dates"] == []
    assert json.loads(matinee("repair"))["dates"] == []

    database = MetricsDatabase.in_process(spark)
    matinee("export-metrics", database.url)
    assert collect_normalized_rows(
        database.read().drop("computed_at")
    ) == collect_normalized_rows(warehouse.metrics.read().drop("computed_at"))


def test_recovered_event_is_included_in_database_metrics(matinee, spark, tmp_path):
    queued_event = {
        "event_id": "e",
        "time_text": "01/03/2025 10:00",
    } | make_request_element()
    database = MetricsDatabase.in_process(spark)
    matinee(
        "append",
        f"{write_tables(tmp_path, {'queued_events': [queued_event]})}/queued_events.parquet",
    )
    matinee("recover", "first")
    assert "2025-03-01" in matinee("events", "--user", queued_event["user_id"])
    matinee("aggregate", "--date", "2025-03-01", "--database", database.url)
    assert database.read().filter("metric_name = 'dau'").first().metric_value == "1.0"


def test_named_queries_can_be_listed_and_saved(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "daily_metrics" in capsys.readouterr().out
    main(
        ["query", "daily_active_users", odd_dir, "--output", str(tmp_path / "result")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "event_date",
        "dau",
        "processed",
    ]
