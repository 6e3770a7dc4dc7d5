"""Ingestion of raw requests into the event store. Jobs that write use a new warehouse in the shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    input_file_name,
    lit,
    octet_length,
)

from matinee.functions.measures import total
from matinee.functions.times import utc_date
from matinee.jobs import exports, loading, publishing, routing
from matinee.operators import formats, lookups, messages, requests
from matinee.runtime import ensure_parallelism
from matinee.schemas import DATED_EVENT, QUEUED_EVENT
from matinee.sources import avro, inputs
from matinee.sources.table import Batch
from matinee.sources.warehouse import EVENT_SORT_COLUMNS, Warehouse


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid request elements, quarantine invalid ones, and return the validation errors per element."""
    warehouse = Warehouse.scratch(spark)
    publishing.validate_elements(
        inputs.event_requests(spark, data_dir), warehouse, Batch("requests")
    )
    elements = warehouse.valid_elements.read().unionByName(
        warehouse.invalid_elements.read(), allowMissingColumns=True
    )
    return elements.fillna("", "errors").selectExpr(
        "request_id", "element_index", "errors = '' AS is_valid", "errors"
    )


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each request as a whole."""
    raw_requests = ensure_parallelism(inputs.event_requests(spark, data_dir))
    return requests.request_validation_results(requests.with_elements(raw_requests))


def publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted requests to the log, then read it back and return the decoded messages."""
    warehouse = Warehouse.scratch(spark)
    publishing.publish(
        inputs.event_requests(spark, data_dir), warehouse, Batch("requests")
    )
    decoded = messages.decode(warehouse.log.read())
    return decoded.select(
        "request_id", "element_index", "message_key", *QUEUED_EVENT.names
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stored batch of log messages and quarantine those that fail to decode."""
    log = inputs.event_messages(spark, data_dir)
    decoded = loading.validate_messages(
        log, Warehouse.scratch(spark), Batch("messages")
    )
    return decoded.select("log_partition", "log_offset", "outcome", *QUEUED_EVENT.names)


def route_log_messages(
    spark: SparkSession, data_dir: str, schema_id: int = 1
) -> DataFrame:
    """Route log messages to the Avro, JSON or quarantine table and return each message's route."""
    warehouse = Warehouse.scratch(spark)
    routing.split_by_format(
        inputs.event_messages(spark, data_dir), warehouse, Batch("messages"), schema_id
    )
    routed = warehouse.unroutable_messages.read().withColumnRenamed("reason", "route")
    for route, table in (
        (formats.AVRO, warehouse.avro_payloads),
        (formats.JSON, warehouse.json_payloads),
    ):
        routed = routed.unionByName(
            table.read().withColumn("route", lit(route)), allowMissingColumns=True
        )
    payload_size = octet_length("payload").cast("long").alias("payload_bytes")
    return routed.select(
        "log_partition", "log_offset", "route", "schema_id", payload_size
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each queued event's ``time_text`` into a UTC timestamp (second precision) and date."""
    return messages.normalize(inputs.queued_events(spark, data_dir))


def avro_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the queued events to Avro files and read them back."""
    warehouse = Warehouse.scratch(spark)
    path = warehouse.path("avro")
    exports.export_avro(
        inputs.queued_events(spark, data_dir),
        path,
        warehouse.rejected_events,
        Batch("export"),
    )
    return avro.read_events(spark, path)


def _build_event_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.events.write(inputs.movie_events(spark, data_dir), Batch("history"))
    return warehouse


def event_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event store, append the queued events and return all stored events."""
    warehouse = _build_event_warehouse(spark, data_dir)
    loading.append_queued(
        inputs.queued_events(spark, data_dir), warehouse, Batch("queue")
    )
    return warehouse.events.read().select(*DATED_EVENT.names)


def event_store_merge_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event store, insert queued events whose IDs are not yet stored and return the inserted rows."""
    warehouse = _build_event_warehouse(spark, data_dir)
    inserted = loading.merge_queued(
        inputs.queued_events(spark, data_dir), warehouse, Batch("queue")
    )
    return inserted.select(*DATED_EVENT.names)


def recover_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log and the queue, then recover and return quarantined events with non-ISO timestamps."""
    warehouse = Warehouse.scratch(spark)
    loading.ingest(inputs.event_messages(spark, data_dir), warehouse, Batch("log"))
    loading.append_queued(
        inputs.queued_events(spark, data_dir), warehouse, Batch("queue")
    )
    return loading.recover_quarantined_events(warehouse, Batch("recovery")).select(
        *DATED_EVENT.names
    )


def event_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one block of events per ingestion date, compact the store and return statistics per event date."""
    store = Warehouse.scratch(spark).events
    store.write_blocks(
        inputs.movie_events(spark, data_dir),
        utc_date("ingested_at"),
        EVENT_SORT_COLUMNS,
        "history",
    )
    store.compact()
    events = store.read()
    stats = events.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("event_ids"),
        total("progress_seconds").alias("progress_sum"),
    )
    files = events.select("event_date", input_file_name().alias("file"))
    return stats.join(
        files.groupBy("event_date").agg(count_distinct("file").alias("file_count")),
        "event_date",
    )


def events_on_date(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 30)
) -> DataFrame:
    """Return all stored events for the given UTC date."""
    return lookups.filter_by_date(inputs.movie_events(spark, data_dir), day)


def lookup_event(
    spark: SparkSession, data_dir: str, event_id: str | None = None
) -> DataFrame:
    """Look up an event by ID, defaulting to the smallest stored ID."""
    events = inputs.movie_events(spark, data_dir)
    if event_id is None:
        event_id = events.agg(F.min("event_id")).first()[0]
    return lookups.filter_by_id(events, event_id)


def lookup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events whose IDs appear in the publish receipts."""
    return lookups.filter_by_ids(
        inputs.movie_events(spark, data_dir), inputs.publish_receipts(spark, data_dir)
    )


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary stored events."""
    return lookups.preview(inputs.movie_events(spark, data_dir))
