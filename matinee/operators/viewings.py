"""Viewing reports. A viewing is the set of events with the same user, session and movie."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from matinee.functions.measures import is_event_type, safe_divide, total
from matinee.functions.times import DAY, HOUR, seconds_between, utc_date
from matinee.operators.ranking import medians
from matinee.operators.timelines import Timelines
from matinee.runtime import checkpoint
from matinee.schemas import (
    FINISHED,
    LIKED,
    PAUSED,
    PLAYBACK_TYPES,
    RESUMED,
    STARTED,
    VIEWING_KEY,
)

DROPOFF_STEP_SECONDS = 600
DROPOFF_MAX_SECONDS = 9_000


def _event_time_if_type(event_type: str) -> Column:
    return when(is_event_type(event_type), col("event_time"))


def _started_viewings(events_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per started viewing, with its earliest ``start_time`` and ``agg_exprs``."""
    viewings_df = events_df.groupBy(*VIEWING_KEY).agg(
        F.min(_event_time_if_type(STARTED)).alias("start_time"), *agg_exprs
    )
    return viewings_df.filter("start_time IS NOT NULL")


def viewing_summary(events_df: DataFrame) -> DataFrame:
    """Aggregate playback events and likes into one row per viewing, including viewings with no start event."""
    return (
        events_df.filter(is_event_type(*PLAYBACK_TYPES, LIKED))
        .groupBy(*VIEWING_KEY)
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("event_count"),
            count_if(is_event_type(PAUSED)).alias("pause_count"),
            bool_or(is_event_type(STARTED)).alias("started"),
            bool_or(is_event_type(FINISHED)).alias("finished"),
            bool_or(is_event_type(LIKED)).alias("liked"),
            F.max("progress_seconds").alias("max_progress"),
            count_distinct("device_type").alias("device_count"),
        )
    )


def viewing_funnel(events_df: DataFrame) -> DataFrame:
    """Count viewings at each funnel stage (started, finished, finished and liked) by first start date."""
    viewings_df = _started_viewings(
        events_df.filter(is_event_type(STARTED, FINISHED, LIKED)),
        F.max(_event_time_if_type(FINISHED)).alias("last_finish"),
        F.max(_event_time_if_type(LIKED)).alias("last_like"),
    )
    is_finished = col("last_finish") >= col("start_time")
    return (
        viewings_df.groupBy(utc_date("start_time").alias("start_date"))
        .agg(
            F.count("*").alias("started"),
            count_if(is_finished).alias("finished"),
            count_if(is_finished & (col("last_like") >= col("start_time"))).alias(
                "finished_and_liked"
            ),
        )
        .withColumn("completion_rate", safe_divide("finished", "started"))
    )


def pause_durations(events_df: DataFrame) -> DataFrame:
    """Compute pause and resume counts and the total and median pause duration, by the pause's date and device."""
    order = ["event_time", "event_type", "event_id", "device_type"]
    timeline_df = Timelines(
        events_df.filter(is_event_type(PAUSED, RESUMED)).select(*VIEWING_KEY, *order),
        VIEWING_KEY,
        order,
    ).distinct()
    # A pause event adds to the pause count; the resume immediately after it supplies the duration.
    pause = when(is_event_type(PAUSED), struct(*order)).otherwise(col("previous"))
    keys = ["pause_date", "device_type"]
    durations_df = checkpoint(
        timeline_df.filter(pause["event_type"] == PAUSED)
        .groupBy(
            utc_date(pause["event_time"]).alias("pause_date"),
            pause["device_type"].alias("device_type"),
            when(
                is_event_type(RESUMED),
                seconds_between("previous.event_time", "event_time"),
            ).alias("seconds"),
        )
        .count()
    )
    count, seconds = col("count"), col("seconds")
    totals_df = durations_df.groupBy(*keys).agg(
        total(when(seconds.isNull(), count)).alias("pauses"),
        total(when(seconds.isNotNull(), count)).alias("resumed"),
        total(seconds * count).alias("total_pause_seconds"),
    )
    medians_df = medians(durations_df, keys, "seconds").withColumnRenamed(
        "median", "median_pause_seconds"
    )
    return totals_df.join(medians_df, keys, "left")


def played_seconds(events_df: DataFrame) -> DataFrame:
    """Compute the actual seconds played per date and movie, including abandoned viewings.

    Each event contributes its increase in playback position, capped at the elapsed time to exclude seeks.
    """
    order = ["event_time", "progress_seconds"]
    positions_df = events_df.filter(
        is_event_type(*PLAYBACK_TYPES) & (col("progress_seconds") >= 0)
    ).select(*VIEWING_KEY, *order)
    progress_delta = col("progress_seconds") - col("previous.progress_seconds")
    play_time = greatest(
        least(progress_delta, seconds_between("previous.event_time", "event_time")),
        lit(0),
    )
    return (
        Timelines(positions_df, VIEWING_KEY, order)
        .rows.groupBy(utc_date("event_time").alias("event_date"), "movie_id")
        .agg(
            F.sum(play_time).alias("played_seconds"),
            count_distinct("user_id").alias("viewers"),
        )
    )


def movie_dropoff(
    events_df: DataFrame,
    step_seconds: int = DROPOFF_STEP_SECONDS,
    max_seconds: int = DROPOFF_MAX_SECONDS,
) -> DataFrame:
    """Compute the count and share of each movie's started viewings that reach each progress threshold."""
    max_progress = greatest(F.max("progress_seconds"), lit(0)).alias("reach")
    counts_sql = ", ".join(
        f"count_if(reach >= {threshold})"
        for threshold in range(0, max_seconds + 1, step_seconds)
    )
    return (
        _started_viewings(events_df, max_progress)
        .groupBy("movie_id")
        .agg(expr(f"array({counts_sql})").alias("curve"))
        .select(
            "movie_id",
            col("curve")[0].alias("viewings"),
            posexplode("curve").alias("mark", "reached"),
        )
        .select(
            "movie_id",
            (col("mark") * step_seconds).alias("mark_seconds"),
            "reached",
            safe_divide("reached", "viewings").alias("share"),
        )
    )


def peak_concurrent_viewings(events_df: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent viewings per hour and the first second it was reached.

    Uses a sweep line: a viewing adds +1 at its start and -1 after its last second. A viewing that spans midnight
    adds +1 again there, so each date has an independent running total over at most 86,400 seconds.
    """
    intervals_df = _started_viewings(
        events_df, F.max("event_time").alias("end_time")
    ).selectExpr(
        "unix_seconds(start_time) AS opens", "unix_seconds(end_time) + 1 AS closes"
    )
    midnight_count_sql = f"floor(closes / {DAY}) - floor(opens / {DAY})"
    deltas_df = (
        intervals_df.selectExpr(
            f"stack(3, opens, 1L, 1, closes, 1L, -1, (floor(opens / {DAY}) + 1) * {DAY}, {midnight_count_sql}, 1)"
            " AS (first_second, days, change)"
        )
        .filter("days > 0")
        .groupBy("first_second", "days")
        .agg(F.sum("change").alias("change"))
        .selectExpr(
            f"explode(sequence(first_second, first_second + (days - 1) * {DAY}, {DAY})) AS second",
            "change",
        )
        .groupBy("second")
        .agg(F.sum("change").alias("change"))
    )
    second = col("second")
    day = floor(col("second") / DAY)
    daily_window = Window.partitionBy(day).orderBy(second)
    concurrency_df = deltas_df.select(
        second,
        F.sum("change").over(daily_window).alias("open"),
        (coalesce(lead(second).over(daily_window), (day + 1) * DAY) - 1).alias("until"),
    )
    peak = F.max(
        struct("open", (-greatest(second, col("hour") * HOUR)).alias("earliness"))
    )
    return (
        concurrency_df.filter("open > 0")
        .withColumn(
            "hour", explode(sequence(floor(second / HOUR), floor(col("until") / HOUR)))
        )
        .groupBy(timestamp_seconds(col("hour") * HOUR).alias("hour_start"))
        .agg(
            peak["open"].alias("peak_viewings"),
            timestamp_seconds(-peak["earliness"]).alias("peak_time"),
        )
    )
