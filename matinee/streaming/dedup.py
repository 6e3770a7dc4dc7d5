"""Streaming ingestion that deduplicates by event ID, regardless of how far apart duplicates arrive.

The state store tracks the earliest log position of each ID. There is no watermark, so state is never evicted
and late events are never dropped. Each batch looks up only its own IDs and does not read stored events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from matinee.jobs.loading import add_ingested_at
from matinee.operators import messages
from matinee.runtime import cached, run_concurrently
from matinee.schemas import DATED_EVENT, LOG_POSITION
from matinee.sources.table import Batch
from matinee.sources.warehouse import DeduplicatedEventStore, Warehouse
from matinee.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    TriggerInterval,
    batch_timestamp,
    start_foreach_batch_with_state,
)


def ingest_once(
    log: DataFrame,
    warehouse: Warehouse,
    interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Write the earliest valid occurrence of each event to ``warehouse.unique_events``."""
    decoded = messages.to_events(log)
    id_updates = (
        decoded.filter("reason IS NULL")
        .withColumn("seen_at", batch_timestamp())
        .groupBy("event_id")
        .agg(
            F.min(struct(*LOG_POSITION, "seen_at")).alias("earliest"),
            F.min("seen_at").alias("first_seen_at"),
        )
        .filter(col("earliest.seen_at") == batch_timestamp())
        .select(
            "event_id",
            (col("first_seen_at") != batch_timestamp()).alias("is_correction"),
        )
    )

    def process_batch(
        batch_df: DataFrame, batch: Batch, updated_ids: DataFrame
    ) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: _store_earliest(
                batch_df.filter("reason IS NULL"),
                updated_ids,
                warehouse.unique_events,
                batch,
            ),
            lambda: warehouse.rejected_messages.write(
                batch_df.filter("reason IS NOT NULL"), batch
            ),
        )

    return start_foreach_batch_with_state(
        decoded,
        id_updates,
        warehouse.checkpoint("ingest_once"),
        process_batch,
        interval_seconds,
    )


def _store_earliest(
    events: DataFrame,
    updated_ids: DataFrame,
    store: DeduplicatedEventStore,
    batch: Batch,
) -> None:
    """Write the batch's earliest occurrence of each ID in ``updated_ids`` and record any corrections."""
    payload_columns = [name for name in DATED_EVENT.names if name != "event_id"]
    earliest = events.groupBy("event_id").agg(
        F.min(struct(*LOG_POSITION, *payload_columns)).alias("copy")
    )
    with cached(
        earliest.join(updated_ids, "event_id").select(
            "event_id", "is_correction", "copy.*"
        )
    ) as deduplicated:
        store.copies.write(add_ingested_at(deduplicated), batch)
        corrections = deduplicated.filter("is_correction")
        if not corrections.isEmpty():
            store.corrections.write(corrections, batch)
