"""The message log between publishers and consumers, backed by Parquet files or a Kafka topic."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod
from pyspark.sql.types import StructType

from matinee.operators.skew import HotKeys
from matinee.operators.timelines import Timelines
from matinee.runtime import parallelism
from matinee.schemas import MESSAGE, PUBLISHED_MESSAGE
from matinee.sources import avro
from matinee.sources.inputs import stream_parquet
from matinee.sources.table import Batch, Table

# Event log defaults, which a deployment can override.
DEFAULT_PARTITIONS = 3
DEFAULT_TOPIC = "movie-events"

_SEND_ORDER = ("request_id", "element_index")

_BATCH_MESSAGES_PER_TASK = 1_000_000


class MessageLog(Protocol):
    """A log that keeps each key's messages in one partition, in request and element order."""

    def append(self, messages: DataFrame, batch: Batch) -> DataFrame:
        """Append the messages and return them, blocking until all are written."""

    def stream(self) -> DataFrame:
        """Stream the log from the earliest offset as ``MESSAGE`` rows."""


class FileLog:
    """A Parquet-backed log with consecutive offsets per partition. Each batch is appended exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, num_partitions: int = DEFAULT_PARTITIONS
    ):
        self._initial_ends = [0] * num_partitions
        self._table = Table(
            spark,
            path,
            PUBLISHED_MESSAGE,
            partition_by="log_partition",
            layout=lambda rows: rows.sortWithinPartitions(
                "log_partition", "log_offset"
            ),
        )

    def append(self, messages: DataFrame, batch: Batch) -> DataFrame:
        if not self._table.holds(batch):
            end_offsets = self._table.notes.get("ends", self._initial_ends)
            partitioned_df = messages.withColumn(
                "log_partition", pmod(F.hash("message_key"), lit(len(end_offsets)))
            )
            message_counts = dict(
                partitioned_df.groupBy("log_partition").count().collect()
            )
            # Every log partition is a hot key, so split it into ranges that tasks number and write in parallel.
            hot_keys = HotKeys(
                partitioned_df,
                ["log_partition"],
                _SEND_ORDER,
                sum(message_counts.values()),
            )
            numbered_df = Timelines(
                partitioned_df, ["log_partition"], _SEND_ORDER, hot_keys
            ).numbered()
            self._table.write(
                numbered_df.withColumn(
                    "log_offset",
                    get(lit(end_offsets), "log_partition") + col("step") - 1,
                ),
                batch,
                notes={
                    "ends": [
                        offset + message_counts.get(partition, 0)
                        for partition, offset in enumerate(end_offsets)
                    ]
                },
            )
        return self.read_last_batch(batch.writer)

    def read(self) -> DataFrame:
        """Read all messages, including their source request ID and element index."""
        return self._table.read()

    def read_last_batch(self, writer: str) -> DataFrame:
        """Read the messages from a writer's latest batch."""
        return self._table.read_last_batch(writer)

    def stream(self) -> DataFrame:
        # The streaming file source requires partition columns last, in directory order.
        data_fields = [column for column in MESSAGE if column.name != "log_partition"]
        schema = (
            StructType(data_fields).add("version", "long").add(MESSAGE["log_partition"])
        )
        self._table.folder.make()
        return stream_parquet(
            self._table.spark, self._table.folder.path, schema
        ).select(*MESSAGE.names)


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires the ``spark-sql-kafka`` package.

    Spark writes to Kafka with at-least-once delivery. Duplicates share an event ID, so a deduplicating
    consumer stores each event once. If ``avro_schema_id`` is set, the topic holds Avro instead of JSON.
    ``options`` are passed to the connector, for example for authentication.
    """

    spark: SparkSession
    bootstrap_servers: str
    topic: str = DEFAULT_TOPIC
    avro_schema_id: int | None = None
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def append(self, messages: DataFrame, batch: Batch) -> DataFrame:
        producer_options = {
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        records = to_kafka_records(messages, self.avro_schema_id)
        records.write.format("kafka").options(
            **producer_options | self._connection()
        ).save()
        return messages

    def stream(self) -> DataFrame:
        num_tasks = parallelism(self.spark)
        consumer_options = {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(_BATCH_MESSAGES_PER_TASK * num_tasks),
            # The topic has few partitions, so split them to parse on all cores.
            "minPartitions": str(num_tasks),
        }
        reader = self.spark.readStream.format("kafka").options(
            **consumer_options | self._connection()
        )
        return from_kafka_records(reader.load(), self.avro_schema_id)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers} | self.options


def to_kafka_records(
    messages: DataFrame, avro_schema_id: int | None = None
) -> DataFrame:
    """Convert messages to Kafka ``key`` and ``value`` columns.

    Kafka preserves per-key ordering only if a single task sends all messages for that key.
    """
    value = col("message_value")
    if avro_schema_id is not None:
        value = avro.message_from_json(value, avro_schema_id)
    sorted_df = messages.repartition("message_key").sortWithinPartitions(*_SEND_ORDER)
    return sorted_df.select(col("message_key").alias("key"), value.alias("value"))


def from_kafka_records(
    records: DataFrame, avro_schema_id: int | None = None
) -> DataFrame:
    """Convert Kafka source records to ``MESSAGE`` rows."""
    value = col("value")
    value = (
        value.cast("string")
        if avro_schema_id is None
        else avro.message_to_json(value, avro_schema_id)
    )
    return records.select(
        "offset", "partition", "timestamp", col("key").cast("string"), value
    ).toDF(*MESSAGE.names)
