"""Tests for audits and reports on small inputs with hand-computed results. Malformed payloads are synthetic."""

import json
from datetime import date

import pytest

from matinee import schemas
from matinee.operators import journeys, retention, revisions, traffic
from matinee.plans import streams
from matinee.schemas import FINISHED, LIKED, PAUSED, RESUMED
from tests.support import (
    parse_utc,
    make_request_element,
    make_event,
    make_events_df,
    make_df,
    collect_normalized_rows,
    make_message_value,
    write_tables,
)

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))
TEN, ELEVEN, NOON = (parse_utc(f"2025-03-01T{hour}:00:00") for hour in (10, 11, 12))


def test_rejected_requests_are_grouped_by_first_validation_error(spark):
    invalid_device = make_request_element(device_type="WATCH")
    invalid_user = make_request_element(user_id=1)
    bodies = [
        [make_request_element(), invalid_device, invalid_user, make_request_element()],
        invalid_device,
        [invalid_user],
        make_request_element(),
        [],
    ]
    rows = [
        (request_id, TEN, json.dumps(body)) for request_id, body in enumerate(bodies)
    ] + [(9, parse_utc("2025-03-02"), "{")]
    assert collect_normalized_rows(
        traffic.request_rejections(make_df(spark, rows, schemas.REQUEST))
    ) == [
        (FIRST, "device_type", 2, 3, 2),
        (FIRST, "user_id", 1, 1, 0),
        (SECOND, "body", 1, 0, 0),
    ]


def test_key_audit_reports_users_with_missing_or_mismatched_keys_or_multiple_partitions(
    spark,
):
    messages = [
        ("fine", "fine", 0),
        ("fine", "fine", 0),
        ("keyless", None, 0),
        ("keyless", "keyless", 0),
    ]
    messages += [("misfiled", "other", 1), ("moved", "moved", 1), ("moved", "moved", 2)]
    rows = [
        (offset, partition, TEN, key, make_message_value(user_id=user))
        for offset, (user, key, partition) in enumerate(messages)
    ]
    assert collect_normalized_rows(
        traffic.log_key_audit(
            make_df(spark, [*rows, (9, 2, TEN, "fine", "{")], schemas.MESSAGE)
        )
    ) == [
        ("keyless", 2, 1, 0, 1),
        ("misfiled", 1, 0, 1, 1),
        ("moved", 2, 0, 0, 2),
    ]


def test_order_audit_measures_lag_from_max_prior_event_time_and_ignores_duplicate_offsets(
    spark,
):
    minute_by_offset = {0: 10, 1: 30, 2: 20, 3: 25, 4: 40}
    rows = [
        (
            offset,
            0,
            TEN,
            "u",
            make_message_value(
                timestamp=f"2025-03-01T09:{minute_by_offset[offset]}:00Z"
            ),
        )
        for offset in (0, 1, 2, 2, 3, 4)
    ]
    rows.append((5, 1, TEN, "u", make_message_value(timestamp="2025-03-01T08:00:00Z")))
    assert collect_normalized_rows(
        traffic.log_order_audit(make_df(spark, rows, schemas.MESSAGE))
    ) == [("u", 0, 5, 2, 600, 2)]


def test_partition_load_counts_bytes_and_reports_hottest_key(spark):
    rows = [
        (0, 0, TEN, "b", "12"),
        (1, 0, TEN, "a", "é"),
        (2, 0, TEN, "b", None),
        (0, 1, TEN, None, "1"),
    ]
    rows.append((3, 0, ELEVEN, "a", ""))
    assert collect_normalized_rows(
        traffic.log_partition_load(make_df(spark, rows, schemas.MESSAGE))
    ) == [
        (TEN, 0, 3, 4, "b", 2, 0.75),
        (TEN, 1, 1, 1, None, 0, 0.25),
        (ELEVEN, 0, 1, 0, "a", 1, 1.0),
    ]


def test_log_health_reports_error_counts_by_type_and_max_delay(spark, tmp_path):
    values = [
        make_message_value(timestamp="2025-03-01T09:58:00Z"),
        make_message_value(),
        "[]",
        make_message_value(user_id=1),
    ]
    rows = [(offset, 0, TEN, "u", value) for offset, value in enumerate(values)] + [
        (7, 1, NOON, "u", make_message_value(timestamp="?"))
    ]
    assert collect_normalized_rows(
        streams.stream_log_health(
            spark, write_tables(tmp_path, {"event_messages": rows})
        )
    ) == [
        (TEN, 0, 4, 1, 1, 0, 3, 120),
        (NOON, 1, 1, 0, 0, 1, 7, None),
    ]


def test_write_is_stale_when_newer_pending_or_served_value_differs(spark):
    served_metrics = [
        (FIRST, name, "1", NOON)
        for name in ("behind served", "same value", "untouched")
    ]
    served_metrics.append((FIRST, "fresh", "1", TEN))
    pending_writes = [
        (1, FIRST, "behind served", "2", ELEVEN),
        (2, FIRST, "same value", "1", TEN),
        (3, FIRST, "fresh", "2", ELEVEN),
        (4, FIRST, "behind pending", "1", ELEVEN),
        (5, FIRST, "behind pending", "2", TEN),
    ]
    tables = make_df(spark, pending_writes, schemas.METRIC_WRITE), make_df(
        spark, served_metrics, schemas.METRIC
    )
    assert collect_normalized_rows(traffic.stale_metric_writes(*tables)) == [
        (FIRST, "behind pending", 2, 5, TEN, 4, ELEVEN),
        (FIRST, "behind served", 1, 1, ELEVEN, None, NOON),
    ]


def test_metric_revisions_reflect_returning_users_and_late_events(spark):
    late_fields = {"ingested_at": parse_utc("2025-03-03")}
    events = [
        make_event("ann", TEN, movie_id="a"),
        make_event("ann", "2025-03-02", movie_id="a"),
    ]
    events += [
        make_event("bob", event_time, movie_id="b", **late_fields)
        for event_time in (TEN, ELEVEN)
    ]
    events.append(make_event("bob", NOON, FINISHED, progress_seconds=90, **late_fields))
    assert collect_normalized_rows(
        revisions.metric_revisions(make_events_df(spark, events))
    ) == [
        (FIRST, FIRST, 1, 1, 0.0, 0.0, "a:1", 0.0, 0.0),
        (FIRST, SECOND, 1, 1, 0.0, 0.0, "a:1", 1.0, 0.0),
        (FIRST, THIRD, 4, 2, 90.0, 1 / 3, "b:2 a:1", 0.5, 0.0),
        (SECOND, SECOND, 1, 1, 0.0, 0.0, "a:1", 0.0, 0.0),
    ]


def test_duplicate_impact_reports_changes_in_watch_time_and_conversion(spark):
    start = make_event("ann", TEN)
    finish = make_event("ann", NOON, FINISHED, progress_seconds=100)
    events = (
        [start] * 3
        + [finish] * 2
        + [
            make_event("bob", TEN),
            make_event("bob", NOON, FINISHED, progress_seconds=400),
        ]
    )
    assert collect_normalized_rows(
        revisions.duplicate_impact(make_events_df(spark, events))
    ) == [(FIRST, 7, 3, 2, 200, 250, 3 / 4, 1)]


def test_millisecond_and_non_positive_positions_are_implausible(spark):
    positions = [90, 100, 110, 330, 100_000, 0, -30, None]
    events = [
        make_event(f"u{i}", TEN, FINISHED, progress_seconds=seconds)
        for i, seconds in enumerate(positions)
    ]
    result = revisions.implausible_watch_times(make_events_df(spark, events))
    assert collect_normalized_rows(result) == [(FIRST, 7, 2, 1, 100_600 / 7, 630 / 4)]


def test_movie_retention_counts_viewers_returning_to_any_movie(spark):
    starts = [
        ("ann", 1, "a"),
        ("ann", 1, "a"),
        ("ann", 2, "b"),
        ("ann", 8, "b"),
        ("bob", 1, "a"),
        ("bob", 3, "a"),
    ]
    events = [
        make_event(user, f"2025-03-0{day}", movie_id=movie)
        for user, day, movie in starts
    ]
    events.append(make_event("bob", "2025-03-02", LIKED))
    assert collect_normalized_rows(
        retention.movie_retention(make_events_df(spark, events))
    ) == [
        ("a", 3, 1, 1, 1 / 3, 1 / 3),
        ("b", 2, 0, 0, 0.0, 0.0),
    ]


def test_time_to_return_right_censors_open_intervals(spark):
    active_days_by_user = {"ann": [1, 2, 5], "bob": [1, 4], "cy": [3], "di": [1]}
    events = [
        make_event(user, f"2025-03-0{day}")
        for user, days in active_days_by_user.items()
        for day in days
    ]
    result = collect_normalized_rows(
        retention.time_to_return(make_events_df(spark, events))
    )
    assert [row[:4] for row in result] == [
        (False, 3, 1, 1),
        (True, 1, 4, 1),
        (True, 3, 2, 1),
    ]
    assert [row[4] for row in result] == pytest.approx([1, 1 / 4, 1 - 3 / 4 * 1 / 2])


def test_device_handoffs_count_only_unfinished_movies(spark):
    mobile_fields = {"device_type": "MOBILE"}
    events = [
        *(
            make_event(user, TEN, PAUSED, progress_seconds=600, **mobile_fields)
            for user in ("ann", "bob")
        ),
        make_event("ann", ELEVEN, RESUMED, progress_seconds=600),
        make_event("bob", NOON, progress_seconds=0, session_id="later"),
        make_event("cy", TEN, FINISHED, progress_seconds=900, **mobile_fields),
        make_event("cy", NOON, progress_seconds=0),
    ]
    assert collect_normalized_rows(
        journeys.device_handoffs(make_events_df(spark, events))
    ) == [("MOBILE", "TV", 2, 2, 1, 5400.0)]
