"""Periodic incremental load of a populated warehouse: queue to event store, rollups and serving table."""

from collections.abc import Iterator
from time import monotonic

from pyspark.sql import DataFrame

from matinee.jobs import aggregation, loading
from matinee.jobs.aggregation import REFRESH_INTERVAL_SECONDS, RunSummary
from matinee.sources.table import Batch
from matinee.sources.warehouse import Warehouse
from matinee.streaming.runner import AVAILABLE_NOW, start_foreach_batch


def run_once(queue: DataFrame, warehouse: Warehouse) -> RunSummary:
    """Store and roll up new events from the ``queue`` stream, then refresh the affected metrics from the rollups.

    The refresh is driven by the rollups rather than the queue, so it also picks up data added by other jobs or
    interrupted runs. Events are never double-counted, and a run with no new data writes to no tables.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        loading.append_queued(batch_df, warehouse, batch)
        loading.update_rollups(warehouse, batch)

    start_time = monotonic()
    start_foreach_batch(
        queue, warehouse.checkpoint("cycle"), process_batch, AVAILABLE_NOW
    ).awaitTermination()
    refresh_summary = aggregation.refresh_new(warehouse.facts, warehouse.metrics)
    return RunSummary(refresh_summary.processed, round(monotonic() - start_time, 3))


def run_periodically(
    queue: DataFrame,
    warehouse: Warehouse,
    interval_seconds: float = REFRESH_INTERVAL_SECONDS,
) -> Iterator[RunSummary]:
    """Call ``run_once`` immediately and then once per interval, yielding summaries while the caller iterates."""
    return aggregation.on_timer(lambda: run_once(queue, warehouse), interval_seconds)
