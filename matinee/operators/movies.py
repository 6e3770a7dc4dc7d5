"""Movie-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from matinee.functions import measures
from matinee.functions.measures import TOTAL_COLUMNS, is_event_type
from matinee.operators import metrics
from matinee.operators.cooccurrence import top_cooccurring_movies
from matinee.operators.ranking import medians
from matinee.operators.skew import salted_join
from matinee.runtime import checkpoint, materialize
from matinee.schemas import LIKED, STARTED


def movie_viewers(events: DataFrame) -> DataFrame:
    """Return the distinct user and movie pairs that have a start event."""
    return (
        events.filter(is_event_type(STARTED)).select("user_id", "movie_id").distinct()
    )


def movie_scorecard(events: DataFrame) -> DataFrame:
    """Compute each movie's views, viewers, rewatchers, likers, conversion, and mean and median watch time."""
    start_session = when(is_event_type(STARTED), col("session_id"))
    movie_stats = (
        events.groupBy("movie_id", "user_id")
        .agg(
            *measures.event_totals(),
            count_distinct(start_session).alias("sessions"),
            bool_or(is_event_type(LIKED)).alias("liked"),
        )
        .groupBy("movie_id")
        .agg(
            *measures.sum_columns(*TOTAL_COLUMNS),
            count_if(col("sessions") >= 1).alias("viewers"),
            count_if(col("sessions") >= 2).alias("rewatchers"),
            count_if("liked").alias("likers"),
        )
    )
    watch_times = checkpoint(
        events.filter(measures.has_watch_time())
        .groupBy("movie_id", "progress_seconds")
        .count()
    )
    return movie_stats.join(
        medians(watch_times, ["movie_id"], "progress_seconds"), "movie_id", "left"
    ).select(
        "movie_id",
        col("starts").alias("views"),
        "viewers",
        "rewatchers",
        "likers",
        measures.view_conversion(),
        measures.avg_watch_time(),
        coalesce("median", lit(0.0)).alias("median_watch_time_seconds"),
    )


def top_movie_movers(views: DataFrame, top_k: int = metrics.CHART_SIZE) -> DataFrame:
    """Return each date's top movies with their previous-day rank and views and their cumulative days in the top k.

    The previous rank is one plus the number of movies that ranked higher, which avoids ranking any date in full.
    """
    # At most ``top_k`` rows per date, which bounds both broadcasts.
    daily_top = checkpoint(metrics.top_movies(views, size=top_k))
    previous_day = views.selectExpr(
        "date_add(event_date, 1) AS event_date", "movie_id", "views AS previous_views"
    )
    previous_views = previous_day.join(
        broadcast(daily_top), ["event_date", "movie_id"], "left_semi"
    )
    ranks_higher = expr(
        "rival_views > previous_views OR (rival_views = previous_views AND rival < movie_id)"
    )
    previous_ranks = (
        previous_day.toDF("event_date", "rival", "rival_views")
        .join(broadcast(previous_views), "event_date")
        .groupBy("event_date", "movie_id", "previous_views")
        .agg((count_if(ranks_higher) + 1).cast("int").alias("previous_place"))
    )
    return daily_top.join(previous_ranks, ["event_date", "movie_id"], "left").select(
        *daily_top.columns,
        "previous_place",
        coalesce("previous_views", lit(0)).alias("previous_views"),
        count("*")
        .over(Window.partitionBy("movie_id").orderBy("event_date"))
        .alias("days_in_top"),
    )


def co_viewed_movies(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` movies that share the most viewers with each movie, using exact counts over all users."""
    user_movies = materialize(movie_viewers(events))
    viewer_counts = user_movies.groupBy("movie_id").agg(count("*").alias("viewers"))
    top_pairs = checkpoint(
        top_cooccurring_movies(user_movies, top_k).join(viewer_counts, "movie_id")
    )
    return salted_join(
        top_pairs,
        viewer_counts.toDF("other_movie_id", "other_viewers"),
        ["other_movie_id"],
    ).selectExpr(
        "movie_id",
        "place",
        "other_movie_id",
        "score AS shared_viewers",
        "score / (viewers + other_viewers - score) AS jaccard",
    )
