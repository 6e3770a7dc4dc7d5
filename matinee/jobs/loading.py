"""Consumer jobs that load messages and queued events into the event store."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct

from matinee.functions.times import format_iso_time, parse_fallback_time
from matinee.operators import calendar, messages
from matinee.operators.skew import bloom_prefilter
from matinee.runtime import cached, materialize, ensure_parallelism, run_concurrently
from matinee.schemas import QUEUED_EVENT
from matinee.sources.table import Batch, Table
from matinee.sources.warehouse import Warehouse

# Sort order for deduplication: among queued rows with the same event id, the first is kept.
_DEDUP_ORDER = (
    "event_time",
    "user_id",
    "movie_id",
    "event_type",
    "device_type",
    "session_id",
    "progress_seconds",
)


def add_ingested_at(events: DataFrame) -> DataFrame:
    """Add ``ingested_at``, the time at which the write begins."""
    return events.withColumn("ingested_at", current_timestamp())


def ingest(
    raw_df: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    skip_redeliveries: bool = False,
) -> None:
    """Store one event per valid message and quarantine invalid messages.

    With ``skip_redeliveries``, events are deduplicated by event id and date.
    """
    with cached(messages.to_events(ensure_parallelism(raw_df))) as decoded_df:
        store_decoded(decoded_df, warehouse, batch, skip_redeliveries)


def store_decoded(
    decoded_df: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    skip_redeliveries: bool = False,
) -> None:
    """Like ``ingest``, but for messages that are already decoded and cached."""
    write_events = (
        partial(_insert_new_events, per_date=True) if skip_redeliveries else _append
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_events(
            decoded_df.filter("reason IS NULL"), warehouse.events, batch
        ),
        lambda: warehouse.rejected_messages.write(
            decoded_df.filter("reason IS NOT NULL"), batch
        ),
    )


def update_rollups(
    warehouse: Warehouse, batch: Batch, state_df: DataFrame | None = None
) -> DataFrame:
    """Update the rollups with the batch just committed to the event store, and return its events.

    The rollups are computed from the stored rows, so the two stay consistent after a restart. ``state_df``
    is passed through to ``StoredFacts.add``.
    """
    stored_df = warehouse.events.read_last_batch(batch.writer)
    warehouse.facts.add(stored_df, batch, state_df)
    return stored_df


def validate_messages(
    raw_df: DataFrame, warehouse: Warehouse, batch: Batch
) -> DataFrame:
    """Decode messages without storing their events, and quarantine those that fail to decode."""
    is_valid = col("outcome") == messages.OK
    decoded_df = materialize(
        messages.clear_valid_raw_text(
            messages.decode(ensure_parallelism(raw_df)), is_valid
        )
    )
    warehouse.rejected_messages.write(
        decoded_df.filter(~is_valid).withColumnRenamed("outcome", "reason"), batch
    )
    return decoded_df


def append_queued(queued: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append all queued events with a valid timestamp, including duplicates, and quarantine the rest."""
    _load_queued(queued, warehouse, batch, _append)


def merge_queued(queued: DataFrame, warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Like ``append_queued``, but deduplicate by event id and skip existing ids. Return the inserted rows."""
    _load_queued(queued, warehouse, batch, _insert_new_events)
    return warehouse.events.read_last_batch(batch.writer)


def recover_quarantined_events(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Load quarantined events whose non-ISO timestamp matches a fallback format, and return the inserted rows.

    Like ``merge_queued``, this skips ids that are already in the store, so it is idempotent.
    """
    has_bad_time = col("reason") == messages.BAD_TIME
    log_events_df = messages.decode(
        warehouse.rejected_messages.read().filter(has_bad_time)
    )
    queued_events_df = warehouse.rejected_events.read().filter(has_bad_time)
    parsed_df = (
        log_events_df.select(*QUEUED_EVENT.names)
        .union(queued_events_df.select(*QUEUED_EVENT.names))
        .withColumn("time", parse_fallback_time(col("time_text")))
        .filter("time IS NOT NULL")
    )
    normalized_df = parsed_df.withColumn("time_text", format_iso_time("time")).drop(
        "time"
    )
    return merge_queued(materialize(normalized_df), warehouse, batch)


def _append(events: DataFrame, store: Table, batch: Batch) -> None:
    store.write(add_ingested_at(events), batch)


def _insert_new_events(
    events: DataFrame, store: Table, batch: Batch, per_date: bool = False
) -> None:
    """Deduplicate events by id, or by id and date if ``per_date`` is set, and append those not yet in the store."""
    keys = ["event_id", "event_date"] if per_date else ["event_id"]
    record = struct(
        *(name for name in (*_DEDUP_ORDER, "event_date") if name not in keys)
    )
    deduped_df = (
        events.groupBy(*keys).agg(F.min(record).alias("copy")).select(*keys, "copy.*")
    )
    stored_keys_df = store.read(
        calendar.collect_distinct_dates(events) if per_date else None
    ).select(*keys)
    filtered_keys_df = bloom_prefilter(stored_keys_df, events, ["event_id"]).distinct()
    # A sorted write samples its input first; cache to avoid scanning the store twice.
    with cached(deduped_df.join(filtered_keys_df, keys, "left_anti")) as new_events_df:
        _append(new_events_df, store, batch)


def _load_queued(
    queued: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    write_events: Callable[[DataFrame, Table, Batch], None],
) -> None:
    events = messages.normalize(queued)
    invalid_df = events.filter("event_time IS NULL").withColumn(
        "reason", lit(messages.BAD_TIME)
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_events(
            events.filter("event_time IS NOT NULL"), warehouse.events, batch
        ),
        lambda: warehouse.rejected_events.write(invalid_df, batch),
    )
