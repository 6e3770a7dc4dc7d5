"""Readers for a directory of input tables, each stored as ``<name>.parquet`` (a file or a directory of files)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee import schemas
from matinee.functions.times import utc_date
from matinee.runtime import parallelism

_BATCH_BYTES_PER_TASK = 256 * 2**20


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files in micro-batches sized by cluster parallelism rather than by the backlog."""
    max_batch_bytes = _BATCH_BYTES_PER_TASK * parallelism(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def _table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, stream: bool
) -> DataFrame:
    if stream:
        # The streaming file source rejects a path to a single file but accepts a glob that matches it.
        return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", schema)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC ``event_date`` that the operators expect."""
    return events.withColumn("event_date", utc_date("event_time"))


def movie_events(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    """Read stored events and add ``event_date``."""
    return with_event_date(
        _table(spark, data_dir, "movie_events", schemas.INGESTED_EVENT, stream)
    )


def event_requests(
    spark: SparkSession, data_dir: str, stream: bool = False
) -> DataFrame:
    """Read raw requests to the publishing service."""
    return _table(spark, data_dir, "event_requests", schemas.REQUEST, stream)


def event_messages(
    spark: SparkSession, data_dir: str, stream: bool = False
) -> DataFrame:
    """Read log messages as received by a consumer."""
    return _table(spark, data_dir, "event_messages", schemas.MESSAGE, stream)


def queued_events(
    spark: SparkSession, data_dir: str, stream: bool = False
) -> DataFrame:
    """Read decoded wire events that have not been stored yet."""
    return _table(spark, data_dir, "queued_events", schemas.QUEUED_EVENT, stream)


def publish_receipts(
    spark: SparkSession, data_dir: str, stream: bool = False
) -> DataFrame:
    """Read the publish receipts collected by callers."""
    return _table(spark, data_dir, "publish_receipts", schemas.RECEIPT, stream)


def stored_metrics(
    spark: SparkSession, data_dir: str, stream: bool = False
) -> DataFrame:
    """Read a snapshot of the serving table."""
    return _table(spark, data_dir, "stored_metrics", schemas.METRIC, stream)


def metric_writes(
    spark: SparkSession, data_dir: str, stream: bool = False
) -> DataFrame:
    """Read pending upserts to the serving table."""
    return _table(spark, data_dir, "metric_writes", schemas.METRIC_WRITE, stream)
