"""Helpers for idempotent micro-batch processing with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from matinee.runtime import cached
from matinee.sources.table import Batch, Table

DEFAULT_INTERVAL_SECONDS = 10

# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None

TriggerInterval = float | None

# Every state store partition writes a file per batch, even when it is empty.
_MAX_STATE_PARTITIONS = 16


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, Batch], None],
    interval_seconds: TriggerInterval,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on every micro-batch.

    After a failure, Spark replays the last batch with the same batch ID, and tables that already committed it
    skip the write. The writer is identified by the query ID, because batch IDs reset with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Batch(f"stream/{query_id}", batch_id))

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if interval_seconds is AVAILABLE_NOW:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{interval_seconds} seconds").start()


def start_stateful_aggregation(
    aggregate: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, Batch], None],
    interval_seconds: TriggerInterval,
) -> StreamingQuery:
    """Start a stateful aggregation that passes each batch's updated groups to ``handler``.

    Only those keys are looked up in the state store, so the cost of a batch is independent of the total state size.
    """

    def process_batch(updated_groups: DataFrame, batch: Batch) -> None:
        with cached(updated_groups):
            # Spark commits state as it computes the batch, so force evaluation even if every table skips the write.
            updated_groups.count()
            handler(updated_groups, batch)

    return start_foreach_batch(
        aggregate, checkpoint, process_batch, interval_seconds, output_mode="update"
    )


def start_foreach_batch_with_state(
    stream: DataFrame,
    aggregate: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, Batch, DataFrame], None],
    interval_seconds: TriggerInterval,
) -> StreamingQuery:
    """Like ``start_foreach_batch``, but ``handler`` also receives the updated groups of the stream's ``aggregate``."""

    def process_batch(combined_df: DataFrame, batch: Batch) -> None:
        rows = combined_df.filter("NOT _is_group")
        groups = combined_df.filter("_is_group")
        handler(rows.select(*stream.columns), batch, groups.select(*aggregate.columns))

    rows = stream.withColumn("_is_group", lit(False))
    groups = aggregate.withColumn("_is_group", lit(True))
    return start_stateful_aggregation(
        rows.unionByName(groups, allowMissingColumns=True),
        checkpoint,
        process_batch,
        interval_seconds,
    )


def batch_timestamp() -> Column:
    """Return the micro-batch start time in a streaming query. A replayed batch keeps its original timestamp."""
    return current_timestamp()


def upsert_updates(
    aggregate: DataFrame,
    table: Table,
    checkpoint: str,
    interval_seconds: TriggerInterval,
) -> StreamingQuery:
    """Start a low-cardinality stateful aggregation and upsert each batch's updated groups into ``table``."""
    # A query copies the session config when it starts, so the original value can be restored immediately.
    conf = aggregate.sparkSession.conf
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = int(conf.get(conf_key))
    conf.set(conf_key, min(original_partitions, _MAX_STATE_PARTITIONS))
    try:
        return start_stateful_aggregation(
            aggregate, checkpoint, table.write, interval_seconds
        )
    finally:
        conf.set(conf_key, original_partitions)
