"""Producer jobs that validate raw requests and publish their events to the message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from matinee.operators import messages, requests
from matinee.runtime import cached, ensure_parallelism, run_concurrently
from matinee.sources.log import MessageLog
from matinee.sources.table import Batch
from matinee.sources.warehouse import Warehouse

PUBLISHED = "published"
REJECTED = "rejected"


def publish(
    raw_df: DataFrame, warehouse: Warehouse, batch: Batch, log: MessageLog | None = None
) -> None:
    """Publish events from accepted requests, write their receipts and quarantine rejected requests.

    ``log`` defaults to the warehouse's log. Receipts are derived from the messages written to the log, so they
    never reference a lost event. Retrying the same ``batch`` completes any missing writes.
    """
    with cached(requests.with_elements(ensure_parallelism(raw_df))) as validated_df:

        def publish_events() -> None:
            events = requests.get_accepted_events(validated_df).withColumnRenamed(
                "received_at", "appended_at"
            )
            encoded_df = messages.encode(
                events.withColumn("issued_id", col("event_id"))
            )
            published_df = (log or warehouse.log).append(encoded_df, batch)
            receipt_columns = {
                "event_id": col("issued_id"),
                "receipt_status": lit(PUBLISHED),
            }
            warehouse.receipts.write(published_df.withColumns(receipt_columns), batch)

        if not warehouse.answers.holds(batch):
            run_concurrently(
                warehouse.spark,
                publish_events,
                lambda: warehouse.rejected_requests.write(
                    requests.get_rejected_requests(validated_df), batch
                ),
            )
            outcome = when(col("accepted"), PUBLISHED).otherwise(REJECTED)
            warehouse.answers.write(
                requests.request_validation_results(validated_df).withColumn(
                    "outcome", outcome
                ),
                batch,
            )


def request_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each processed request's outcome and the number of messages and receipts actually written for it."""
    return (
        warehouse.answers.read()
        .unionByName(
            warehouse.log.read().select("request_id", "log_offset"),
            allowMissingColumns=True,
        )
        .unionByName(
            warehouse.receipts.read().select("request_id", "receipt_status"),
            allowMissingColumns=True,
        )
        .groupBy("request_id")
        .agg(
            F.max("outcome").alias("outcome"),
            count("log_offset").alias("message_count"),
            count("receipt_status").alias("receipt_count"),
        )
        .filter(col("outcome").isNotNull())
    )


def validate_elements(raw_df: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Validate each element independently: store valid ones as typed rows and quarantine the rest with raw text."""
    with cached(
        requests.element_validation_results(
            requests.with_elements(ensure_parallelism(raw_df))
        )
    ) as results_df:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.valid_elements.write(
                results_df.filter("errors = ''"), batch
            ),
            lambda: warehouse.invalid_elements.write(
                results_df.filter("errors != ''"), batch
            ),
        )
