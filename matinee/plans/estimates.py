"""Approximate reports computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import estimates
from matinee.operators.rollups import USERS
from matinee.sources.inputs import movie_events


def approx_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cohort sizes and day-1 and day-7 retention."""
    return estimates.approx_retention(movie_events(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling and cumulative distinct users from one mergeable sketch per date."""
    return estimates.approx_rolling_active_users(
        USERS.partial(movie_events(spark, data_dir))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience sizes and overlap for the top ten movies by view starts."""
    return estimates.approx_audience_overlap(movie_events(spark, data_dir))


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate watch time percentiles per date."""
    return estimates.approx_watch_time_quantiles(movie_events(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as shared logins, that generate an estimated share of all events above 0.5%."""
    return estimates.approx_heavy_users(movie_events(spark, data_dir))
