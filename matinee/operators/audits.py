"""Data quality checks for lost events, duplicates, late arrivals, gaps and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    lit,
    pmod,
    size,
    sort_array,
    timestamp_seconds,
    try_subtract,
    when,
)

from matinee.functions import measures
from matinee.functions.measures import is_event_type
from matinee.functions.times import HOUR, period_number, seconds_between, utc_date
from matinee.operators import calendar
from matinee.operators.skew import HotKeys
from matinee.operators.timelines import Timelines
from matinee.runtime import checkpoint, materialize
from matinee.schemas import (
    EVENT,
    FINISHED,
    PAUSED,
    PLAYBACK_TYPES,
    REQUEST_FIELDS,
    RESUMED,
    STARTED,
    VIEWING_KEY,
)

RESEND_SECONDS = 60
SLOW_SECONDS = 60

BASELINE_DAYS = 7
MIN_BASELINE = 5
ANOMALY_FACTOR = 2


def reconcile_receipts(receipts: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each event that has a receipt as lost, stored once or duplicated."""
    stored_rows = col("stored_rows")
    outcome = (
        when(stored_rows == 0, "lost")
        .when(stored_rows == 1, "stored")
        .otherwise("duplicated")
    )
    return (
        receipts.select("event_id", lit(True).alias("is_receipt"))
        .unionByName(events.select("event_id", "ingested_at"), allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            count("is_receipt").alias("receipt_rows"),
            count("ingested_at").alias("stored_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
        .filter("receipt_rows > 0")
        .select(
            "event_id",
            "receipt_rows",
            "stored_rows",
            outcome.alias("outcome"),
            "first_ingested_at",
        )
    )


def find_duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Find event IDs stored more than once. One variant indicates a redelivery; several indicate conflicting copies."""
    return (
        HotKeys(events, ["event_id"])
        .gather(events)
        .groupBy(*EVENT.names)
        .agg(
            count("*").alias("copies"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
        .groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
        .filter("copies > 1")
    )


def find_resent_events(
    events: DataFrame, within_seconds: int = RESEND_SECONDS
) -> DataFrame:
    """Find resent requests: events that repeat a recent event's payload under a new ID."""
    keys = REQUEST_FIELDS.names
    order_by = ["event_time", "event_id"]
    hot_keys = HotKeys(events, keys)
    requests = (
        hot_keys.gather(events)
        .groupBy(*keys, "event_id")
        .agg(F.min("event_time").alias("event_time"))
    )
    # Split points for hot keys must be actual deduplicated requests, so materialize and resample those.
    timelines = (
        Timelines(materialize(requests), keys, order_by)
        if hot_keys
        else Timelines(requests, keys, order_by, hot_keys)
    )
    return (
        timelines.rows.withColumn(
            "gap_seconds", seconds_between("previous.event_time", "event_time")
        )
        .filter(col("gap_seconds") <= within_seconds)
        .selectExpr(
            "event_id",
            "previous.event_id AS previous_event_id",
            "user_id",
            "event_type",
            "event_time",
            "gap_seconds",
        )
    )


def measure_late_arrival_impact(events: DataFrame) -> DataFrame:
    """Report each date's ingestion lag and the rows and users missed by refreshing only the previous day."""
    lag = seconds_between("event_time", "ingested_at")
    return (
        events.groupBy("event_date", "user_id")
        .agg(
            count("*").alias("processed"),
            count_if(lag > SLOW_SECONDS).alias("slow_rows"),
            F.max(lag).alias("lag"),
            count_if(datediff(utc_date("ingested_at"), "event_date") > 1).alias(
                "missed_rows"
            ),
        )
        .groupBy("event_date")
        .agg(
            *measures.sum_columns("processed", "slow_rows"),
            F.max("lag").alias("max_lag_seconds"),
            *measures.sum_columns("missed_rows"),
            count("*").alias("dau"),
            count_if(col("missed_rows") == col("processed")).alias("missed_users"),
        )
    )


def audit_log_offsets(messages: DataFrame) -> DataFrame:
    """Find the offset ranges in each log partition that are missing or were read more than once."""
    offset = col("log_offset")
    prev_offset = col("previous.log_offset")
    follows_gap = try_subtract(offset, lit(1)) > prev_offset
    reads = Timelines(
        messages.select("log_partition", "log_offset"),
        ["log_partition"],
        ["log_offset"],
    )
    is_duplicate = reads.is_repeat() | (col("copies") > 1)
    findings = checkpoint(reads.rows.filter(follows_gap | is_duplicate))

    missing_ranges = findings.filter(follows_gap).select(
        "log_partition",
        (prev_offset + 1).alias("first_offset"),
        (offset - 1).alias("last_offset"),
    )
    duplicate_offsets = findings.filter(is_duplicate).select(
        "log_partition", "log_offset"
    )
    duplicate_ranges = (
        Timelines(duplicate_offsets, ["log_partition"], ["log_offset"])
        .running(
            "first_offset", when(prev_offset.isNull() | follows_gap, offset), F.max
        )
        .groupBy("log_partition", "first_offset")
        .agg(F.max(offset).alias("last_offset"))
    )
    return (
        missing_ranges.withColumn("finding", lit("missing"))
        .unionByName(duplicate_ranges.withColumn("finding", lit("repeated")))
        .withColumn("offset_count", col("last_offset") - col("first_offset") + 1)
    )


def audit_playback_order(events: DataFrame) -> DataFrame:
    """Find invalid playback event sequences, returning one row per viewing and fault type."""
    order_by = ["event_time", "rank", "event_id"]
    playback = events.filter(is_event_type(*PLAYBACK_TYPES)).withColumn(
        "rank", measures.playback_rank()
    )
    rank = col("rank")
    prev_rank = col("previous.rank")
    start, pause, resume, finish = map(
        PLAYBACK_TYPES.index, (STARTED, PAUSED, RESUMED, FINISHED)
    )
    fault = (
        when(prev_rank.isNull() & (rank != start), "no_start")
        .when(prev_rank.isNotNull() & (rank == start), "restart")
        .when(prev_rank == finish, "after_finish")
        .when((prev_rank == pause) & (rank == pause), "double_pause")
        .when((prev_rank != pause) & (rank == resume), "resume_without_pause")
    )
    return (
        Timelines(playback.select(*VIEWING_KEY, *order_by), VIEWING_KEY, order_by)
        .distinct()
        .withColumn("fault", fault)
        .filter("fault IS NOT NULL")
        .groupBy(*VIEWING_KEY, "fault")
        .agg(count("*").alias("occurrences"), F.min("event_time").alias("first_time"))
    )


def detect_hourly_start_anomalies(events: DataFrame) -> DataFrame:
    """Compare each hour's start count with the median for the same hour over the previous seven days."""
    hourly_starts = events.groupBy(period_number("event_time", HOUR).alias("hour")).agg(
        count_if(is_event_type(STARTED)).alias("starts")
    )
    baseline_window = (
        Window.partitionBy(pmod("hour", lit(24)))
        .orderBy("hour")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    starts = col("starts")
    baseline = col("baseline")
    status = (
        when(baseline.isNull() | (baseline < MIN_BASELINE), "unknown")
        .when(starts * ANOMALY_FACTOR < baseline, "low")
        .when(starts > baseline * ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        calendar.fill_gaps(hourly_starts, "hour")
        .withColumn("past", sort_array(collect_list(starts).over(baseline_window)))
        .withColumn(
            "baseline",
            when(size("past") == BASELINE_DAYS, get("past", BASELINE_DAYS // 2)),
        )
        .select(
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            starts,
            baseline,
            status.alias("verdict"),
        )
    )
