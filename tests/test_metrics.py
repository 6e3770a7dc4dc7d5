"""Tests for metrics computed from events and from rollups."""

import json
import random
from datetime import date, timedelta

import pytest

from matinee import schemas
from matinee.functions.measures import format_top_movies
from matinee.operators import messages, metrics, records, retention
from matinee.operators.metrics import EventFacts
from matinee.plans import daily, daily_sql
from tests import golden
from tests.support import (
    parse_utc,
    make_event,
    make_events_df,
    make_df,
    collect_normalized_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def facts(spark):
    return EventFacts(
        messages.to_events(make_df(spark, golden.make_messages(), schemas.MESSAGE))
    )


def build_metrics_report(facts, dates=None):
    return metrics.daily_metrics(facts, dates).withColumn(
        "top_movies", format_top_movies("top_movies")
    )


def test_metrics_match_golden_values(facts):
    assert collect_normalized_rows(build_metrics_report(facts)) == golden.METRICS


@pytest.mark.parametrize("expected", golden.METRICS[:4], ids=lambda row: str(row[0]))
def test_single_date_report_matches_full_report_row(facts, expected):
    assert collect_normalized_rows(build_metrics_report(facts, [expected[0]])) == [
        expected
    ]


def test_date_without_events_produces_five_default_records(facts):
    records_df = records.to_records(metrics.daily_metrics(facts, [date(2024, 3, 4)]))
    assert {
        row.metric_name: json.loads(row.metric_value) for row in records_df.collect()
    } == {
        "dau": 0,
        "avg_watch_time_seconds": 0,
        "view_conversion": 0,
        "top_movies": [],
        "retention": {"d1": 0, "d7": 0},
    }


def test_records_serialize_daily_metrics_as_json(spark, odd_dir):
    rows = daily.metrics_long(spark, odd_dir).collect()
    actual = {
        (day, name): (json.loads(json_value), numeric_value)
        for day, name, json_value, numeric_value in rows
    }
    expected = run_sql(daily_sql.DAILY_METRICS, odd_dir).to_pylist()
    assert len(actual) == 5 * len(expected)
    for row in expected:
        day = row["metric_date"]
        for name in records.NUMBER_METRICS:
            assert actual[day, name] == pytest.approx((row[name], row[name]), rel=1e-12)
        assert actual[day, "retention"] == (
            {"d1": row["d1"], "d7": row["d7"]},
            row["d1"],
        )
        top_movies, total_views = actual[day, "top_movies"]
        assert (
            " ".join(f"{entry['movie_id']}:{entry['views']}" for entry in top_movies)
            == row["top_movies"]
        )
        assert total_views == sum(entry["views"] for entry in top_movies)


@pytest.mark.parametrize("offsets", [(1, 7), (3, 30), (62,)])
def test_retention_at_arbitrary_offsets_matches_set_intersections(spark, offsets):
    rng = random.Random(2)
    # The date range spans the Unix epoch and several bitmask boundaries.
    starts = {
        (
            f"u{rng.randrange(6)}",
            parse_utc("1969-10-01") + timedelta(rng.randrange(200)),
        )
        for _ in range(700)
    }
    expected = []
    for day in sorted({day for _, day in starts}):
        cohort = [user for user, started_at in starts if started_at == day]
        retained_counts = [
            sum((user, day + timedelta(offset)) in starts for user in cohort)
            for offset in offsets
        ]
        expected.append(
            (
                day.date(),
                len(cohort),
                *retained_counts,
                *(count / len(cohort) for count in retained_counts),
            )
        )
    assert (
        collect_normalized_rows(
            retention.retention(
                make_events_df(spark, [make_event(*start) for start in starts]), offsets
            )
        )
        == expected
    )
