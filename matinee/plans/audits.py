"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import audits, revisions, traffic
from matinee.runtime import ensure_parallelism
from matinee.sources.inputs import (
    event_messages,
    event_requests,
    metric_writes,
    movie_events,
    publish_receipts,
    stored_metrics,
)


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each event with a publish receipt was stored exactly once."""
    return audits.reconcile_receipts(
        publish_receipts(spark, data_dir), movie_events(spark, data_dir)
    )


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids that are stored more than once."""
    return audits.find_duplicate_event_ids(movie_events(spark, data_dir))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of duplicate event ids on daily counts, watch time and conversion."""
    return revisions.duplicate_impact(movie_events(spark, data_dir))


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client retries that were stored under new event ids."""
    return audits.find_resent_events(movie_events(spark, data_dir))


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag per date and the late-arriving data missed by refreshing only the previous day."""
    return audits.measure_late_arrival_impact(movie_events(spark, data_dir))


def metric_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revision history of each date's metrics, to show how long they take to stabilize."""
    return revisions.metric_revisions(movie_events(spark, data_dir))


def log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that the consumer skipped or read more than once."""
    return audits.audit_log_offsets(event_messages(spark, data_dir))


def playback_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find viewings with an invalid sequence of playback events."""
    return audits.audit_playback_order(movie_events(spark, data_dir))


def implausible_watch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finish events with implausible playback positions and measure their impact on daily watch time."""
    return revisions.implausible_watch_times(movie_events(spark, data_dir))


def hourly_start_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with start counts far below or above the baseline, such as outages and traffic spikes."""
    return audits.detect_hourly_start_anomalies(movie_events(spark, data_dir))


def request_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests, and the valid events dropped with them, by date and reason."""
    return traffic.request_rejections(
        ensure_parallelism(event_requests(spark, data_dir))
    )


def log_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose messages span multiple log partitions or are not all keyed by their user id."""
    return traffic.log_key_audit(ensure_parallelism(event_messages(spark, data_dir)))


def log_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose events are out of event-time order within a log partition."""
    return traffic.log_order_audit(ensure_parallelism(event_messages(spark, data_dir)))


def log_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly load and busiest key for each log partition."""
    return traffic.log_partition_load(event_messages(spark, data_dir))


def stale_metric_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics where pending writes would overwrite a newer value with a stale one."""
    return traffic.stale_metric_writes(
        metric_writes(spark, data_dir), stored_metrics(spark, data_dir)
    )
