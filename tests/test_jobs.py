"""Tests for batch job output and for safely rerunning jobs after an interruption."""

import json
from collections import Counter
from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest

from matinee import schemas
from matinee.jobs import repair
from matinee.operators import lookups
from matinee.plans import ingestion, ingestion_sql
from matinee.sources import inputs
from tests.support import (
    assert_results_equal,
    parse_utc,
    make_event,
    make_events_df,
    get_physical_plan,
    collect_normalized_rows,
    run_sql,
)


def test_published_log_contains_accepted_elements(spark, odd_dir):
    published = ingestion.publish_requests(spark, odd_dir).toArrow()
    assert_results_equal(
        published.drop_columns("event_id"),
        run_sql(ingestion_sql.PUBLISHED_EVENTS_WITHOUT_IDS, odd_dir),
    )
    assert len(published["event_id"].unique()) == published.num_rows


def test_event_store_sorts_by_user_and_time_and_prunes_date_partitions(
    spark, odd_dir, warehouse
):
    events = inputs.movie_events(spark, odd_dir)
    warehouse.events.write(events)
    warehouse.events.write(events)
    for _ in ("appended", "compacted"):
        for file_uri in warehouse.events.read().inputFiles():
            rows = (
                pq.ParquetFile(file_uri.removeprefix("file://"))
                .read(["user_id", "event_time"])
                .to_pylist()
            )
            assert rows == sorted(
                rows, key=lambda row: (row["user_id"], row["event_time"])
            )
        warehouse.events.compact()
    assert collect_normalized_rows(warehouse.events.read()) == collect_normalized_rows(
        events.union(events)
    )
    plan = get_physical_plan(
        lookups.filter_by_date(warehouse.events.read(), date(2025, 3, 30))
    )
    assert "= 2025-03-30" in plan.partition("PartitionFilters:")[2].splitlines()[0]


def test_event_id_bloom_filter_allows_file_skipping(spark, warehouse):
    warehouse.events.write(
        make_events_df(
            spark, [make_event(f"user{i}", "2025-03-01") for i in range(100)]
        )
    )
    (file_uri,) = warehouse.events.read().inputFiles()
    probe_sql = (
        "SELECT bloom_filter_excludes FROM parquet_bloom_probe('{}', 'event_id', '{}')"
    )
    for event_id, is_skipped in (
        (make_event("user7", "2025-03-01")["event_id"], False),
        ("user7", True),
    ):
        assert duckdb.sql(
            probe_sql.format(file_uri.removeprefix("file://"), event_id)
        ).fetchall() == [(is_skipped,)]


def test_compacting_daily_appends_preserves_all_rows(spark, odd_dir):
    summary = ingestion.event_store_compaction(spark, odd_dir).toArrow()
    assert_results_equal(
        summary.drop_columns("file_count"),
        run_sql(ingestion_sql.STORE_CONTENTS, odd_dir),
    )
    assert summary["file_count"].unique().to_pylist() == [1]


def test_preview_returns_ten_stored_rows(spark, odd_dir):
    preview_counts = Counter(
        collect_normalized_rows(ingestion.preview_events(spark, odd_dir))
    )
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        collect_normalized_rows(
            inputs.movie_events(spark, odd_dir).select(*schemas.EVENT.names)
        )
    )
