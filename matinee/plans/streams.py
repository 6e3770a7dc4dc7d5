"""Streaming jobs that process all available data in an input table and then stop."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.publishing import request_outcomes
from matinee.operators import rollups
from matinee.schemas import DATED_EVENT
from matinee.sources.inputs import event_messages, event_requests, movie_events
from matinee.sources.rollup_store import RollupStore
from matinee.sources.warehouse import Warehouse
from matinee.streaming import dedup, services, views
from matinee.streaming.replay import replay
from matinee.streaming.runner import AVAILABLE_NOW


def stream_publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the request stream and return each request's outcome, message count and receipt count."""
    warehouse = Warehouse.scratch(spark)
    services.publish(
        event_requests(spark, data_dir, stream=True), warehouse, AVAILABLE_NOW
    ).awaitTermination()
    return request_outcomes(warehouse)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message stream into an empty event store and return the stored events."""
    warehouse = Warehouse.scratch(spark)
    services.start_ingestion(
        event_messages(spark, data_dir, stream=True), warehouse, AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.events.read().select(*DATED_EVENT.names)


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``stream_ingest``, but deduplicate by event ID, keeping the earliest valid record."""
    warehouse = Warehouse.scratch(spark)
    dedup.ingest_once(
        event_messages(spark, data_dir, stream=True), warehouse, AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.unique_events.read().select(*DATED_EVENT.names)


def stream_log_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full consumer pipeline on the message stream and return the serving table."""
    warehouse = Warehouse.scratch(spark)
    services.consume(
        event_messages(spark, data_dir, stream=True), warehouse, AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.dashboard()


def stream_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four daily rollups from the event stream and return their merged states."""
    warehouse = Warehouse.scratch(spark)
    store = RollupStore(spark, warehouse.path("rollups"))
    events = movie_events(spark, data_dir, stream=True)
    services.start_rollup_updates(
        events, store, warehouse.checkpoint("roll_up"), AVAILABLE_NOW
    ).awaitTermination()
    return rollups.describe_states(store.merged).drop("state_count")


def stream_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an initially empty serving table from the event stream and return it."""
    warehouse = Warehouse.scratch(spark)
    events = movie_events(spark, data_dir, stream=True)
    services.refresh_metrics(events, warehouse, AVAILABLE_NOW).awaitTermination()
    return warehouse.dashboard().drop("processed")


def _run_streaming_view(
    spark: SparkSession, data_dir: str, kind: type[views.LiveView]
) -> DataFrame:
    view = kind(Warehouse.scratch(spark))
    view.start(
        movie_events(spark, data_dir, stream=True), AVAILABLE_NOW
    ).awaitTermination()
    return view.read()


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events in ingestion order so that late-arriving events update earlier daily totals."""
    view = views.DailyTotals(Warehouse.scratch(spark))
    replay(
        movie_events(spark, data_dir).select("event_date", "event_type", "ingested_at"),
        view.start,
    )
    return view.read()


def stream_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and decoding errors per log partition and hour from the message stream."""
    view = views.LogHealth(Warehouse.scratch(spark))
    view.start(
        event_messages(spark, data_dir, stream=True), AVAILABLE_NOW
    ).awaitTermination()
    return view.read()


def stream_hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per hour and device type from the event stream."""
    return _run_streaming_view(spark, data_dir, views.HourlyActiveUsers)


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten movies in each one-hour sliding window of the event stream."""
    return _run_streaming_view(spark, data_dir, views.TrendingMovies)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream into visits per user."""
    return _run_streaming_view(spark, data_dir, views.UserVisits)


def stream_start_finish_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match start and finish events in the stream and classify views as finished, abandoned or open."""
    return _run_streaming_view(spark, data_dir, views.StartFinishMatches)


def stream_resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest playback position per user and movie from the event stream."""
    return _run_streaming_view(spark, data_dir, views.ResumePositions)
