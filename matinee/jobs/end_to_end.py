"""End-to-end batch pipeline: requests, log, event store, rollups, serving table."""

from pyspark.sql import DataFrame

from matinee.jobs import aggregation, loading, publishing
from matinee.operators import calendar
from matinee.sources.table import Batch
from matinee.sources.warehouse import Warehouse


def process_requests(
    raw_df: DataFrame, warehouse: Warehouse, batch: Batch
) -> aggregation.RunSummary:
    """Process a batch of requests end to end and refresh the metrics for the date range it covers.

    Each stage reads the previous stage's stored output and skips batches it has already committed, so the job
    can be retried after a failure at any point.
    """
    publishing.publish(raw_df, warehouse, batch)
    loading.ingest(warehouse.log.read_last_batch(batch.writer), warehouse, batch)
    event_dates = calendar.collect_distinct_dates(
        loading.update_rollups(warehouse, batch)
    )
    dates_to_refresh = (
        calendar.date_range(event_dates[0], event_dates[-1]) if event_dates else []
    )
    return aggregation.refresh_dates(
        warehouse.facts, warehouse.metrics.write, dates_to_refresh
    )
