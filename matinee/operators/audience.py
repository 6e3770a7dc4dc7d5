"""Audience metrics: active users, user lifecycle and user profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    lag,
    lit,
    row_number,
    struct,
    trunc,
    unix_date,
    zeroifnull,
)

from matinee.functions import measures
from matinee.functions.measures import is_event_type, safe_divide
from matinee.operators import activity, calendar
from matinee.runtime import checkpoint
from matinee.schemas import FINISHED, LIKED, SEARCHED, STARTED

WEEK_DAYS = 7
MONTH_DAYS = 30


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, trailing 7-day WAU and trailing 30-day MAU for each date."""
    last_offset = MONTH_DAYS - 1
    counts = (
        activity.build_lookahead_masks(events, last_offset, active=lit(True))
        .filter(activity.is_active_within("active", 0, last_offset))
        .groupBy(date_add("event_date", last_offset).alias("event_date"))
        .agg(
            count_if(activity.is_active_on_all("active", last_offset)).alias("dau"),
            count_if(
                activity.is_active_within("active", MONTH_DAYS - WEEK_DAYS, last_offset)
            ).alias("wau"),
            count("*").alias("mau"),
        )
    )
    dates = calendar.build_spine(events.select("event_date").distinct(), "event_date")
    return (
        dates.join(counts, "event_date", "left")
        .fillna(0)
        .withColumn("stickiness", safe_divide("dau", "mau"))
    )


def user_lifecycle(events: DataFrame) -> DataFrame:
    """Count each week's new, retained and reactivated users, and those who lapsed since the previous week."""
    user_window = Window.partitionBy("user_id").orderBy("week")
    counts = (
        events.select("user_id", trunc("event_date", "week").alias("week"))
        .distinct()
        .withColumn("since", datediff("week", lag("week").over(user_window)))
        .groupBy(col("week").alias("week_start"))
        .agg(
            count("*").alias("active_users"),
            count_if(col("since").isNull()).alias("new_users"),
            count_if(col("since") == WEEK_DAYS).alias("kept_users"),
            count_if(col("since") > WEEK_DAYS).alias("returned_users"),
        )
        .transform(checkpoint)
    )
    prev_week = counts.selectExpr(
        f"date_add(week_start, {WEEK_DAYS}) AS week_start", "active_users AS before"
    )
    return (
        calendar.fill_gaps(counts, "week_start", WEEK_DAYS)
        .join(prev_week, "week_start", "left")
        .select(
            *counts.columns,
            (zeroifnull("before") - col("kept_users")).alias("lapsed_users"),
        )
    )


def user_profiles(events: DataFrame) -> DataFrame:
    """Summarize each user's activity span, longest daily streak, event counts, movies started and main device."""
    counted_types = {
        "starts": STARTED,
        "finishes": FINISHED,
        "likes": LIKED,
        "searches": SEARCHED,
    }
    time_bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    day_number = row_number().over(Window.partitionBy("user_id").orderBy("event_date"))
    history = (
        events.groupBy("user_id", "event_date")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *(
                count_if(is_event_type(event_type)).alias(name)
                for name, event_type in counted_types.items()
            ),
        )
        .withColumn("streak", unix_date("event_date") - day_number)
        .groupBy("user_id", "streak")
        .agg(
            *time_bounds,
            count("*").alias("days"),
            *measures.sum_columns(*counted_types),
        )
        .groupBy("user_id")
        .agg(
            *time_bounds,
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            *measures.sum_columns(*counted_types),
        )
    )
    movies = (
        events.filter(is_event_type(STARTED))
        .groupBy("user_id")
        .agg(count_distinct("movie_id").alias("movies_started"))
    )
    devices = (
        events.groupBy("user_id", "device_type")
        .count()
        .groupBy("user_id")
        .agg(
            F.min(struct(-col("count"), "device_type"))["device_type"].alias(
                "main_device"
            )
        )
    )
    return (
        history.join(movies, "user_id", "left")
        .fillna(0, "movies_started")
        .join(devices, "user_id")
    )
