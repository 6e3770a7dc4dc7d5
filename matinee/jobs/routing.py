"""Route messages from a mixed-format log so that each decoder only receives the format it supports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.operators import formats
from matinee.runtime import cached, run_concurrently
from matinee.sources.table import Batch
from matinee.sources.warehouse import Warehouse


def split_by_format(
    raw_df: DataFrame, warehouse: Warehouse, batch: Batch, schema_id: int
) -> None:
    """Write Avro payloads matching ``schema_id`` and JSON values to separate tables, and quarantine the rest.

    Each message is written to exactly one of the three tables, preserving its bytes, log position and key.
    """
    with cached(raw_df):
        routed_df = formats.with_route(raw_df, schema_id)
        unroutable_df = routed_df.filter("payload IS NULL").withColumnRenamed(
            "route", "reason"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.avro_payloads.write(
                routed_df.filter(col("route") == formats.AVRO), batch
            ),
            lambda: warehouse.json_payloads.write(
                routed_df.filter(col("route") == formats.JSON), batch
            ),
            lambda: warehouse.unroutable_messages.write(unroutable_df, batch),
        )
