"""Streaming versions of the main jobs: publishing, ingestion, rollup updates and metric refreshes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    date_sub,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from matinee.functions.measures import is_event_type
from matinee.jobs import aggregation, loading, publishing
from matinee.jobs.aggregation import REFRESH_INTERVAL_SECONDS
from matinee.operators.messages import to_events
from matinee.operators.retention import RETENTION_DAYS
from matinee.runtime import cached
from matinee.schemas import STARTED
from matinee.sources.log import MessageLog
from matinee.sources.rollup_store import RollupStore
from matinee.sources.table import Batch
from matinee.sources.warehouse import Warehouse
from matinee.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    TriggerInterval,
    batch_timestamp,
    start_foreach_batch,
    start_foreach_batch_with_state,
)

# Column pruning is not pushed down through foreachBatch, so streams select these columns up front.
_ROLLUP_INPUT_COLUMNS = (
    "event_date",
    "user_id",
    "movie_id",
    "event_type",
    "progress_seconds",
)


def publish(
    requests: DataFrame,
    warehouse: Warehouse,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
    log: MessageLog | None = None,
) -> StreamingQuery:
    """Validate and publish requests as they arrive, and record their outcomes."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        publishing.publish(batch_df, warehouse, batch, log)

    return start_foreach_batch(
        requests, warehouse.checkpoint("publish"), process_batch, interval_seconds
    )


def start_ingestion(
    messages: DataFrame,
    warehouse: Warehouse,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Decode the message log into the event store."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        loading.ingest(batch_df, warehouse, batch)

    return start_foreach_batch(
        messages, warehouse.checkpoint("ingest"), process_batch, interval_seconds
    )


def start_rollup_updates(
    events: DataFrame,
    rollups: RollupStore,
    checkpoint: str,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Add each batch of events to the rollups, regardless of event date."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            rollups.add(batch_df, batch)

    return start_foreach_batch(
        events.select(*_ROLLUP_INPUT_COLUMNS),
        checkpoint,
        process_batch,
        interval_seconds,
    )


def refresh_metrics(
    events: DataFrame,
    warehouse: Warehouse,
    interval_seconds: TriggerInterval = REFRESH_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Update the rollups and serving table from a stream of events that are stored elsewhere."""

    def process_batch(
        batch_df: DataFrame, batch: Batch, prior_user_days: DataFrame
    ) -> None:
        warehouse.facts.add(batch_df, batch, prior_user_days)
        _refresh_metrics(batch_df, warehouse)

    projected = events.select(*_ROLLUP_INPUT_COLUMNS)
    checkpoint = warehouse.checkpoint("refresh_metrics")
    return start_foreach_batch_with_state(
        projected,
        _get_prior_user_days(projected),
        checkpoint,
        process_batch,
        interval_seconds,
    )


def consume(
    messages: DataFrame,
    warehouse: Warehouse,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
    skip_redeliveries: bool = False,
) -> StreamingQuery:
    """Start the end-to-end consumer: each batch updates the event store, rollups and serving table, in that order.

    ``skip_redeliveries`` excludes duplicates caused by at-least-once writes to the log from all three. The event
    store is then the source of truth, so each batch reads the stored IDs and users for its dates.
    """

    def process_batch(
        decoded: DataFrame, batch: Batch, prior_user_days: DataFrame
    ) -> None:
        loading.store_decoded(decoded, warehouse, batch, skip_redeliveries)
        _refresh_metrics(
            loading.update_rollups(
                warehouse, batch, None if skip_redeliveries else prior_user_days
            ),
            warehouse,
        )

    events = to_events(messages)
    user_day_state = _get_prior_user_days(events.filter("reason IS NULL"))
    return start_foreach_batch_with_state(
        events,
        user_day_state,
        warehouse.checkpoint("consume"),
        process_batch,
        interval_seconds,
    )


def _get_prior_user_days(events: DataFrame) -> DataFrame:
    """Return the user days from earlier batches that affect the current batch's audience counts.

    State is keyed by user and cohort date. It records the first batch with activity on that date, and the first
    batch with a start event on that date and on each of its retention dates.
    """
    offsets = [0, *RETENTION_DAYS]
    is_start = is_event_type(STARTED)
    offset = col("offset")

    def aggregate_user_day(days: int, started: bool) -> Column:
        is_match = (offset == days) & (is_start | lit(not started))
        return struct(
            date_add("cohort_date", days).alias("event_date"),
            lit(started).alias("started"),
            F.min(when(is_match, col("seen_at"))).alias("first_seen_at"),
        )

    return (
        events.withColumn(
            "offset", explode(when(is_start, lit(offsets)).otherwise(lit([0])))
        )
        .withColumns(
            {
                "cohort_date": date_sub("event_date", offset),
                "seen_at": batch_timestamp(),
            }
        )
        .groupBy("user_id", "cohort_date")
        .agg(
            array(
                aggregate_user_day(0, False),
                *(aggregate_user_day(days, True) for days in offsets)
            ).alias("days")
        )
        .select("user_id", inline("days"))
        .filter(col("first_seen_at") != batch_timestamp())
        .drop("first_seen_at")
    )


def _refresh_metrics(new_events: DataFrame, warehouse: Warehouse) -> None:
    """Recompute the metrics affected by ``new_events`` from the rollups. Idempotent except for ``computed_at``."""
    has_starts = dict(
        new_events.groupBy("event_date").agg(bool_or(is_event_type(STARTED))).collect()
    )
    dates_with_starts = [day for day in has_starts if has_starts[day]]
    aggregation.refresh_dates(
        warehouse.facts, warehouse.metrics.write, list(has_starts), dates_with_starts
    )
