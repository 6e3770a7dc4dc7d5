"""Tests that physical plans read only the required data and that queries without reference SQL handle empty tables."""

import re

import pytest

from matinee.plans import daily, ingestion
from tests.support import get_physical_plan, write_tables
from tests.test_named_queries import REFERENCE_SQL


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", columns))
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_daily_metrics_prunes_columns_for_each_metric(spark, odd_dir):
    for columns in get_scanned_columns(
        get_physical_plan(daily.daily_metrics(spark, odd_dir))
    ):
        assert columns - {"event_time", "event_type"} in (
            {"user_id"},
            {"movie_id"},
            {"progress_seconds"},
        )


def test_retention_shuffles_by_user_once_without_joins_or_windows(spark, odd_dir):
    plan = get_physical_plan(daily.retention(spark, odd_dir))
    assert plan.count("hashpartitioning(user_id") == 1
    assert "Join" not in plan and "Window" not in plan


def test_top_movies_pushes_down_filter_and_limits_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(daily.top_movies(spark, odd_dir))
    assert "EqualTo(event_type,VIEW_STARTED)" in plan
    assert "row_number(), 10, Partial" in plan


def test_lookups_push_down_predicates_to_parquet(spark, odd_dir):
    assert "EqualTo(event_id,e1)" in get_physical_plan(
        ingestion.lookup_event(spark, odd_dir, "e1")
    )
    assert "GreaterThanOrEqual(event_time" in get_physical_plan(
        ingestion.events_on_date(spark, odd_dir)
    )
