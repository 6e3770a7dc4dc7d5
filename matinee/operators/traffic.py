"""Ingestion reports: rejected requests, message log usage and conflicting metric writes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from matinee.functions import measures
from matinee.functions.times import HOUR, period_start, seconds_between, utc_date
from matinee.operators import messages, requests
from matinee.operators.timelines import Timelines
from matinee.runtime import materialize
from matinee.schemas import METRIC_KEY


def request_rejections(requests_df: DataFrame) -> DataFrame:
    """Count rejected requests, and the valid elements dropped with them, by date and first validation error."""
    errors = array_remove("elements.errors", "")
    first_error = when(
        col("elements").isNull(), lit([requests.UNREADABLE_BODY])
    ).otherwise(F.slice(errors, 1, 1))
    return (
        requests.with_elements(requests_df)
        .withColumn("fault", explode(first_error))
        .groupBy(utc_date("received_at").alias("request_date"), "fault")
        .agg(
            count("*").alias("requests"),
            measures.total(array_size(errors)).alias("invalid_elements"),
            measures.total(array_size("elements") - array_size(errors)).alias(
                "valid_elements_lost"
            ),
        )
    )


def log_key_audit(log_df: DataFrame) -> DataFrame:
    """Find users with no ordering guarantee: a message key is missing or wrong, or their messages span partitions."""
    return (
        messages.decode(log_df)
        .filter(col("outcome") == messages.OK)
        .groupBy("user_id")
        .agg(
            count("*").alias("messages"),
            count_if(col("message_key").isNull()).alias("unkeyed"),
            count_if(col("message_key") != col("user_id")).alias("miskeyed"),
            count_distinct("log_partition").alias("partitions"),
        )
        .filter("unkeyed > 0 OR miskeyed > 0 OR partitions > 1")
    )


def log_order_audit(log_df: DataFrame) -> DataFrame:
    """Find users with out-of-order events within a log partition, and their maximum event-time lag.

    A consumer that relies on offset order sees these users' journeys out of order.
    """
    keys = ["user_id", "log_partition"]
    valid_df = (
        messages.to_events(log_df)
        .filter("reason IS NULL")
        .select(*keys, "log_offset", "event_time")
    )
    timelines = Timelines(materialize(valid_df), keys, ["log_offset"])
    lag_seconds = seconds_between("event_time", "latest_time")
    return (
        timelines.running("latest_time", col("event_time"), F.max)
        .filter(~timelines.is_repeat())
        .groupBy(*keys)
        .agg(
            count("*").alias("messages"),
            count_if(lag_seconds > 0).alias("out_of_order"),
            F.max(lag_seconds).alias("max_seconds_behind"),
            F.min(when(lag_seconds > 0, col("log_offset"))).alias("first_offset"),
        )
        .filter("out_of_order > 0")
    )


def log_partition_load(log_df: DataFrame) -> DataFrame:
    """Compute the hourly message count, bytes, traffic share and busiest key for each log partition."""
    busiest = F.min(
        when(
            col("message_key").isNotNull(),
            struct(-col("messages"), "message_key", "messages"),
        )
    )
    return (
        log_df.groupBy(
            period_start("appended_at", HOUR).alias("hour_start"),
            "log_partition",
            "message_key",
        )
        .agg(
            count("*").alias("messages"),
            F.sum(octet_length("message_value")).alias("value_bytes"),
        )
        .groupBy("hour_start", "log_partition")
        .agg(
            *measures.sum_columns("messages", "value_bytes"),
            busiest["message_key"].alias("busiest_key"),
            zeroifnull(busiest["messages"]).alias("busiest_key_messages"),
        )
        .withColumn(
            "share",
            col("messages") / F.sum("messages").over(Window.partitionBy("hour_start")),
        )
    )


def stale_metric_writes(writes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find metric keys whose last write overwrites a more recently computed value, either pending or stored.

    The row from ``stored_df`` is treated as the earliest write and has no ``write_id``.
    """
    write_cols = ["write_id", "computed_at", "metric_value"]
    return (
        writes_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*METRIC_KEY)
        .agg(
            count("write_id").alias("writes"),
            F.max(struct(*write_cols)).alias("winner"),
            max_by(struct(*write_cols), struct("computed_at", "write_id")).alias(
                "freshest"
            ),
        )
        .filter(
            "winner.computed_at < freshest.computed_at AND winner.metric_value != freshest.metric_value"
        )
        .selectExpr(
            *METRIC_KEY,
            "writes",
            "winner.write_id AS winning_write_id",
            "winner.computed_at AS winning_computed_at",
            "freshest.write_id AS freshest_write_id",
            "freshest.computed_at AS freshest_computed_at",
        )
    )
