"""Streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import random
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from matinee import schemas
from matinee.jobs import publishing
from matinee.operators import rollups
from matinee.plans import streams_sql
from matinee.sources import inputs
from matinee.sources.warehouse import Warehouse
from matinee.streaming import dedup, services, views
from matinee.streaming.runner import AVAILABLE_NOW
from tests import golden, odd_data
from tests.support import (
    TABLE_SCHEMAS,
    assert_results_equal,
    parse_utc,
    make_event,
    failing_write,
    collect_normalized_rows,
    run_sql,
    to_arrow,
    make_message_value,
)


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with few shuffle partitions, since each stream restart opens a state store per partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


class StreamHarness:
    """Runs streaming queries against a source directory, reopening the warehouse on every start."""

    def __init__(self, spark, base_dir, table):
        self._spark = spark
        self._folder = base_dir
        self._table = table
        self._inbox = base_dir / "inbox"
        self._inbox.mkdir()

    @property
    def warehouse(self):
        return Warehouse(self._spark, self._folder / "warehouse")

    def deliver(self, rows):
        file_index = len(list(self._inbox.iterdir()))
        pq.write_table(
            to_arrow(rows, TABLE_SCHEMAS[self._table]),
            self._inbox / f"{file_index}.parquet",
        )

    def catch_up(self, start_query):
        stream_df = inputs.stream_parquet(
            self._spark, str(self._inbox), TABLE_SCHEMAS[self._table]
        )
        if self._table == "movie_events":
            stream_df = inputs.with_event_date(stream_df)
        start_query(stream_df, self.warehouse, AVAILABLE_NOW).awaitTermination()

    def play_odd_rows(self, start_query, failing_tables):
        """Stream the edge-case rows in random order as three batches plus an empty one.

        The second batch hits an injected write failure on each of ``failing_tables`` in turn before succeeding.
        """
        rows = odd_data.tables()[self._table]
        random.Random(5).shuffle(rows)
        for batch_index, batch in enumerate([rows[0::3], rows[1::3], [], rows[2::3]]):
            self.deliver(batch)
            for table in failing_tables if batch_index == 1 else ():
                with failing_write(table):
                    self.catch_up(start_query)
            self.catch_up(start_query)


def test_publishing_survives_restarts(spark, odd_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, "event_requests")
    harness.play_odd_rows(services.publish, ["/receipts"])
    assert_results_equal(
        publishing.request_outcomes(harness.warehouse),
        run_sql(streams_sql.REQUEST_OUTCOMES, odd_dir),
    )


def test_consumer_recovers_from_failures_between_writes(spark, odd_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, "event_messages")
    harness.play_odd_rows(
        services.consume, ["/events", "/audience", "/user_days", "/metrics"]
    )
    stored_df = harness.warehouse.events.read()
    rejected_df = harness.warehouse.rejected_messages.read()
    assert_results_equal(
        stored_df.drop("ingested_at"), run_sql(streams_sql.INGESTED_EVENTS, odd_dir)
    )
    assert (
        stored_df.count() + rejected_df.count()
        == inputs.event_messages(spark, odd_dir).count()
    )
    assert_results_equal(
        harness.warehouse.dashboard(), run_sql(streams_sql.METRICS_OF_MESSAGES, odd_dir)
    )


def test_deduplication_keeps_earliest_record_even_if_it_arrives_last(
    spark, odd_dir, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "event_messages")
    harness.play_odd_rows(dedup.ingest_once, ["quarantine/messages"])
    stored_df = harness.warehouse.unique_events.read().select(
        *schemas.DATED_EVENT.names
    )
    assert_results_equal(stored_df, run_sql(streams_sql.EARLIEST_COPIES, odd_dir))


def test_rollups_and_metrics_count_a_replayed_batch_once(spark, odd_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, "movie_events")
    harness.play_odd_rows(services.refresh_metrics, ["/watch_time"])
    merged_df = rollups.describe_states(harness.warehouse.facts.rollups.merged).drop(
        "state_count"
    )
    assert_results_equal(
        merged_df, run_sql(streams_sql.MERGED_STATES, odd_dir), {"users_estimate": 0.02}
    )
    assert_results_equal(
        harness.warehouse.dashboard().drop("processed"),
        run_sql(streams_sql.METRICS_OF_EVENT_DATES, odd_dir),
    )


VIEW_CASES = [
    (views.DailyTotals, "views/daily_totals", streams_sql.DAILY_TOTALS),
    (
        views.HourlyActiveUsers,
        "views/hourly_active_users",
        streams_sql.HOURLY_ACTIVE_USERS,
    ),
    (views.TrendingMovies, "views/trending_movies", streams_sql.TRENDING_MOVIES),
    (views.UserVisits, "views/user_visits", streams_sql.VISITS),
    (
        views.StartFinishMatches,
        "views/start_finish_matches",
        streams_sql.START_FINISH_MATCHES,
    ),
    (views.ResumePositions, "views/resume_positions", streams_sql.RESUME_POSITIONS),
]


def make_view_starter(view_class):
    return lambda stream_df, warehouse, interval: view_class(warehouse).start(
        stream_df, interval
    )


@pytest.mark.parametrize(
    ("kind", "table", "sql"), VIEW_CASES, ids=[case[0].name for case in VIEW_CASES]
)
def test_streaming_view_matches_batch_query(spark, odd_dir, tmp_path, kind, table, sql):
    harness = StreamHarness(spark, tmp_path, "movie_events")
    assert kind(harness.warehouse).read().isEmpty()
    harness.play_odd_rows(make_view_starter(kind), [table])
    assert_results_equal(
        kind(harness.warehouse).read(), run_sql(sql, odd_dir), {"users_estimate": 0.05}
    )


def test_log_health_counts_each_message_once(spark, odd_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, "event_messages")
    harness.play_odd_rows(make_view_starter(views.LogHealth), ["views/log_health"])
    assert_results_equal(
        views.LogHealth(harness.warehouse).read(),
        run_sql(streams_sql.LOG_HEALTH, odd_dir),
    )


def test_late_event_merges_two_visits(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "movie_events")
    for timestamps, visit_count in (
        (["2025-03-01T22:00:00", "2025-03-02T04:00:00"], 2),
        (["2025-03-02T01:00:00"], 1),
    ):
        harness.deliver([make_event("u", ts) for ts in timestamps])
        harness.catch_up(make_view_starter(views.UserVisits))
        visits = collect_normalized_rows(views.UserVisits(harness.warehouse).read())
        assert len(visits) == visit_count
    assert visits == [
        ("u", parse_utc("2025-03-01T22:00:00"), parse_utc("2025-03-02T04:00:00"), 3, 3)
    ]


def test_redeliveries_are_deduplicated_without_corrections(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "event_messages")
    for event_numbers in (range(1, 12), range(6, 18)):
        harness.deliver(golden.make_messages(*event_numbers))
        harness.catch_up(dedup.ingest_once)
    stored_df = harness.warehouse.unique_events.copies.read()
    assert stored_df.count() == stored_df.select("event_id").distinct().count() == 17
    assert harness.warehouse.unique_events.corrections.read().isEmpty()


def test_batch_without_start_events_does_not_rewrite_earlier_dates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "movie_events")
    first_day_snapshots = []
    for event in (
        make_event("u", "2025-03-01"),
        make_event("u", "2025-03-02", schemas.LIKED),
    ):
        harness.deliver([event])
        harness.catch_up(services.refresh_metrics)
        first_day_snapshots.append(
            collect_normalized_rows(
                harness.warehouse.metrics.read().filter("metric_date = '2025-03-01'")
            )
        )
    assert (
        len(first_day_snapshots[0]) == 5
        and first_day_snapshots[0] == first_day_snapshots[1]
    )


def test_skipped_redeliveries_are_excluded_from_metrics(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "event_messages")
    consume = partial(services.consume, skip_redeliveries=True)
    harness.deliver(golden.make_messages(*range(1, 12)) * 2)
    harness.catch_up(consume)
    harness.deliver(golden.make_messages(*range(6, 18)))
    with failing_write("/movie_views"):
        harness.catch_up(consume)
    harness.catch_up(consume)
    metrics_with_e16_deduplicated = (
        date(2024, 3, 8),
        3,
        3,
        0.0,
        0.0,
        "m1:2 m2:1",
        0.0,
        0.0,
    )
    assert collect_normalized_rows(harness.warehouse.dashboard()) == [
        *golden.METRICS[:3],
        metrics_with_e16_deduplicated,
    ]


def test_returning_viewers_and_late_events_update_earlier_retention(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "event_messages")
    on_time_numbers = [number for number in range(1, 15) if number != 8]
    rewritten_counts = []
    for event_numbers, expected_retention in (
        (on_time_numbers, (1 / 2, 0)),
        ([15, 16, 17], (1 / 2, 1 / 2)),
        ([8], (1 / 3, 2 / 3)),
    ):
        previous_metrics = set(
            collect_normalized_rows(harness.warehouse.metrics.read())
        )
        harness.deliver(golden.make_messages(*event_numbers))
        harness.catch_up(services.consume)
        assert (
            collect_normalized_rows(harness.warehouse.dashboard())[0][-2:]
            == expected_retention
        )
        rewritten_counts.append(
            len(
                set(collect_normalized_rows(harness.warehouse.metrics.read()))
                - previous_metrics
            )
        )
    assert rewritten_counts == [15, 6, 5]
    assert collect_normalized_rows(harness.warehouse.dashboard()) == [
        row for row in golden.METRICS if row[1]
    ]


def test_consumer_handles_min_and_max_timestamps(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "event_messages")
    timestamps = ["0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"]
    harness.deliver(
        [
            (0, 0, parse_utc("2025-03-01"), "u", make_message_value(timestamp=ts))
            for ts in timestamps
        ]
    )
    harness.catch_up(services.consume)
    assert collect_normalized_rows(
        harness.warehouse.dashboard().select("metric_date", "dau")
    ) == [(date.min, 1), (date.max, 1)]


def test_stream_keeps_last_value_of_duplicate_json_keys(spark, tmp_path):
    harness = StreamHarness(spark.newSession(), tmp_path, "event_messages")
    harness.deliver(
        [
            (
                0,
                0,
                parse_utc("2025-03-01"),
                "u",
                make_message_value(user_id="last").replace(
                    "{", '{"user_id": "first", '
                ),
            )
        ]
    )
    harness.catch_up(dedup.ingest_once)
    assert collect_normalized_rows(
        harness.warehouse.unique_events.read().select("user_id")
    ) == [("last",)]
