"""Reports on viewings, journeys, users and movies."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import audience, graphs, journeys, movies, viewings, visits
from matinee.operators.metrics import EventFacts
from matinee.sources.inputs import movie_events


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's chronological event timeline."""
    return journeys.user_timeline(movie_events(spark, data_dir))


def journey_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transitions between consecutive event types."""
    return journeys.journey_transitions(movie_events(spark, data_dir))


def top_viewing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common event sequences within a viewing."""
    return journeys.top_viewing_paths(movie_events(spark, data_dir))


def device_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often users switch device type mid-movie and how often the playback position is lost."""
    return journeys.device_handoffs(movie_events(spark, data_dir))


def search_to_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each search converted to a start of the movie, and the time to conversion."""
    return journeys.search_to_view(movie_events(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps longer than three hours."""
    return visits.user_visits(movie_events(spark, data_dir))


def viewing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per viewing."""
    return viewings.viewing_summary(movie_events(spark, data_dir))


def viewing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the viewing funnel from start to finish to like."""
    return viewings.viewing_funnel(movie_events(spark, data_dir))


def pause_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pause counts, resume counts and pause durations."""
    return viewings.pause_durations(movie_events(spark, data_dir))


def played_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual seconds played per date and movie."""
    return viewings.played_seconds(movie_events(spark, data_dir))


def movie_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewings of each movie that reach each ten-minute progress threshold."""
    return viewings.movie_dropoff(movie_events(spark, data_dir))


def peak_concurrent_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent viewings per hour, for capacity planning."""
    return viewings.peak_concurrent_viewings(movie_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, trailing weekly and trailing monthly active user counts."""
    return audience.rolling_active_users(movie_events(spark, data_dir))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return audience.user_lifecycle(movie_events(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each user's history."""
    return audience.user_profiles(movie_events(spark, data_dir))


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience, rewatch, like, conversion and watch time metrics for each movie."""
    return movies.movie_scorecard(movie_events(spark, data_dir))


def top_movie_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day rank changes for each date's top ten movies."""
    return movies.top_movie_movers(
        EventFacts(movie_events(spark, data_dir)).movie_views()
    )


def co_viewed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the ten other movies with the largest viewer overlap."""
    return movies.co_viewed_movies(movie_events(spark, data_dir))


def movie_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies using the graph of viewer transitions between consecutive views."""
    return graphs.movie_flow_rank(movie_events(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of user ids linked by shared sessions."""
    return graphs.linked_accounts(movie_events(spark, data_dir))
