"""Sessionize each user's events into visits by inactivity gap, regardless of session id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from matinee.functions import measures
from matinee.functions.measures import is_event_type
from matinee.functions.times import HOUR, period_number, seconds_between
from matinee.operators.timelines import Timelines
from matinee.schemas import STARTED

VISIT_GAP_SECONDS = 3 * HOUR


def user_visits(
    events_df: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Return one numbered row per visit. Inactivity longer than ``gap_seconds`` starts a new visit."""
    started_movie = when(is_event_type(STARTED), col("movie_id")).alias("started_movie")
    activity_df = events_df.select("user_id", "event_time", "session_id", started_movie)
    is_same_visit = seconds_between("previous.event_time", "event_time") <= gap_seconds
    return (
        Timelines(
            activity_df, ["user_id"], ["event_time", "session_id", "started_movie"]
        )
        .running("visit_number", when(is_same_visit, 0).otherwise(1))
        .groupBy("user_id", "visit_number")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.sum("copies").alias("event_count"),
            count_distinct("session_id").alias("session_count"),
            count_distinct("started_movie").alias("movies_started"),
        )
    )


def visit_fragments(
    events_df: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate events into partial visits. A user's events in one ``gap_seconds`` time bucket always belong
    to the same visit, so even the most active user is reduced to a few rows per day."""
    return (
        events_df.groupBy(
            "user_id", period_number("event_time", gap_seconds).alias("period")
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("event_count"),
            count_if(is_event_type(STARTED)).alias("starts"),
        )
        .drop("period")
    )


def joined(parts: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Merge fragments or visits that overlap or are at most ``gap_seconds`` apart. The result can be merged again."""
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    time_bounds = (
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return (
        parts.withColumn(
            "opens",
            when(
                seconds_between(prev_max_end, "first_time") <= gap_seconds, 0
            ).otherwise(1),
        )
        .withColumn("visit", F.sum("opens").over(user_window))
        .groupBy("user_id", "visit")
        .agg(*time_bounds, *measures.sum_columns("event_count", "starts"))
        .drop("visit")
    )
