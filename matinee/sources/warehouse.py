"""Table definitions for a deployment, stored under a single root directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from matinee import schemas
from matinee.operators import records
from matinee.runtime import new_work_dir
from matinee.sources.database import MetricsDatabase
from matinee.sources.layouts import range_sorted_layout
from matinee.sources.log import FileLog
from matinee.sources.rollup_store import StoredFacts
from matinee.sources.table import Batch, Table, latest_wins

# This sort order colocates each user's events within a date.
EVENT_SORT_COLUMNS = ("event_date", "user_id", "event_time")

# Event IDs are random, so point lookups need a Bloom filter to skip files.
_EVENT_ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#event_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class ServingTable(Table):
    """The metrics serving table. Writes upsert by date and metric name and are mirrored to ``database`` if set."""

    def __init__(
        self, spark: SparkSession, path: str, database: MetricsDatabase | None = None
    ):
        super().__init__(
            spark, path, schemas.METRIC, merge=latest_wins(*schemas.METRIC_KEY)
        )
        self._database = database

    def write(self, rows: DataFrame, batch: Batch | None = None, **options) -> None:
        # Upsert into the database first, because jobs treat a write to this table as their completion marker.
        if self._database and not self.holds(batch):
            self._database.upsert(rows)
        super().write(rows, batch, **options)


@dataclass(frozen=True)
class DeduplicatedEventStore:
    """An event store with one row per event ID, including its source log position.

    If an earlier duplicate arrives after a later one was stored, it is also appended to ``copies``, and a row
    in the small ``corrections`` table filters out the later one on read.
    """

    copies: Table
    corrections: Table

    def read(self) -> DataFrame:
        """Return the earliest occurrence of each event, as of the last completed batch."""
        log_position = struct(*schemas.LOG_POSITION)
        corrections = self.corrections.read().select(
            col("event_id").alias("corrected_id"), log_position.alias("winner")
        )
        is_superseded = (col("event_id") == col("corrected_id")) & (
            log_position > col("winner")
        )
        return self.copies.read().join(corrections, is_superseded, "left_anti")


class Warehouse:
    """Catalog of the tables under ``root``. Each table is created on first write.

    If ``database`` is set, every job that writes to the serving table also updates that relational table.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: MetricsDatabase | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_work_dir(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return self.path(f"checkpoints/{job}")

    def table(self, name: str, schema: StructType | str, **options) -> Table:
        """Return the named table, passing ``options`` through to ``Table``."""
        return Table(self.spark, self.path(name), schema, **options)

    @cached_property
    def log(self) -> FileLog:
        """Published messages, keyed by user."""
        return FileLog(self.spark, self.path("log"))

    @cached_property
    def receipts(self) -> Table:
        """One receipt for each message in the log."""
        return self.table("receipts", schemas.ISSUED_RECEIPT)

    @cached_property
    def answers(self) -> Table:
        """The outcome of each request, written last."""
        return self.table("answers", schemas.REQUEST_OUTCOME)

    @cached_property
    def valid_elements(self) -> Table:
        """Request elements that passed element-level validation."""
        return self.table("valid_elements", schemas.VALID_ELEMENT)

    @cached_property
    def avro_payloads(self) -> Table:
        """Framed Avro messages from a mixed-format log, with the header stripped."""
        return self.table("routed/avro", schemas.ROUTED_MESSAGE)

    @cached_property
    def json_payloads(self) -> Table:
        """JSON messages from a mixed-format log."""
        return self.table("routed/json", schemas.ROUTED_MESSAGE)

    @cached_property
    def events(self) -> Table:
        """The event store, including duplicates."""
        return self._event_table("events", schemas.STORED_EVENT)

    @cached_property
    def unique_events(self) -> DeduplicatedEventStore:
        """The event store of the deduplicating consumer."""
        copies = self._event_table("unique_events", schemas.EVENT_WITH_POSITION)
        return DeduplicatedEventStore(
            copies, self.table("unique_event_corrections", schemas.EVENT_POSITION)
        )

    @cached_property
    def facts(self) -> StoredFacts:
        """The event store rollups used to compute metrics."""
        return StoredFacts(self.spark, self.path("rollups"))

    @cached_property
    def metrics(self) -> ServingTable:
        """The serving table."""
        return ServingTable(self.spark, self.path("metrics"), self.database)

    @cached_property
    def rejected_requests(self) -> Table:
        """Quarantine: requests that were not published, with their raw body."""
        return self.table("quarantine/requests", schemas.REJECTED_REQUEST)

    @cached_property
    def invalid_elements(self) -> Table:
        """Quarantine: request elements with their text and invalid fields. The raw body is stored only once."""
        return self.table("quarantine/elements", schemas.INVALID_ELEMENT)

    @cached_property
    def rejected_messages(self) -> Table:
        """Quarantine: messages without a valid event, with their log position and raw value."""
        return self.table("quarantine/messages", schemas.REJECTED_MESSAGE)

    @cached_property
    def unroutable_messages(self) -> Table:
        """Quarantine: messages of unknown format or schema, with their log position and raw bytes."""
        return self.table("quarantine/unroutable", schemas.UNROUTABLE_MESSAGE)

    @cached_property
    def rejected_events(self) -> Table:
        """Quarantine: wire-format events that could not be stored or exported."""
        return self.table("quarantine/events", schemas.REJECTED_EVENT)

    @property
    def append_only_tables(self) -> list[Table]:
        """The tables that can be compacted while jobs are writing to them."""
        quarantine_tables = [
            self.rejected_requests,
            self.invalid_elements,
            self.rejected_messages,
            self.rejected_events,
        ]
        dedup_tables = [self.unique_events.copies, self.unique_events.corrections]
        routing_tables = [
            self.avro_payloads,
            self.json_payloads,
            self.unroutable_messages,
        ]
        return [
            self.events,
            self.receipts,
            self.answers,
            self.valid_elements,
            *dedup_tables,
            *routing_tables,
            *quarantine_tables,
        ]

    def dashboard(self) -> DataFrame:
        """Return the serving table pivoted to one row per date, with event counts from the rollups."""
        daily_metrics = records.dashboard(self.metrics.read(), self.facts.processed())
        return daily_metrics.fillna(0, "processed").withColumn(
            "dau", col("dau").cast("long")
        )

    def _event_table(self, name: str, schema: StructType) -> Table:
        layout = range_sorted_layout(*EVENT_SORT_COLUMNS)
        return self.table(
            name,
            schema,
            partition_by="event_date",
            layout=layout,
            file_options=_EVENT_ID_BLOOM_FILTER_OPTIONS,
        )
