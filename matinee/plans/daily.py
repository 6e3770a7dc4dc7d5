"""Daily metrics and retention, computed directly from stored events."""

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.measures import format_top_movies
from matinee.operators import metrics, records
from matinee.operators import retention as cohorts
from matinee.operators.metrics import EventFacts
from matinee.sources.inputs import movie_events


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report, with all five metrics for every date from the first event to the last."""
    report = metrics.daily_metrics(EventFacts(movie_events(spark, data_dir)))
    return report.withColumn("top_movies", format_top_movies("top_movies"))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics as serving records, each with a headline value extracted from its JSON."""
    report = metrics.daily_metrics(EventFacts(movie_events(spark, data_dir)))
    return records.with_headline_value(records.to_records(report))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of active users and processed events per date."""
    return metrics.daily_active_users(movie_events(spark, data_dir))


def avg_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean playback position of ``VIEW_FINISHED`` events per date."""
    return metrics.avg_watch_time(EventFacts(movie_events(spark, data_dir)))


def view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of ``VIEW_FINISHED`` to ``VIEW_STARTED`` events per date."""
    return metrics.view_conversion(EventFacts(movie_events(spark, data_dir)))


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by view starts for each date."""
    return metrics.top_movies(EventFacts(movie_events(spark, data_dir)).movie_views())


def device_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by date and device type, with subtotals."""
    return metrics.device_metrics_cube(movie_events(spark, data_dir))


def viewer_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who started a view on each date."""
    return cohorts.viewer_cohort(movie_events(spark, data_dir))


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1 and day-7 retention for each daily viewer cohort."""
    return cohorts.retention(movie_events(spark, data_dir))


def retained_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who returned exactly one or seven days after each cohort date."""
    return cohorts.retained_users(movie_events(spark, data_dir))


def movie_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1 and day-7 retention for each movie's viewers."""
    return cohorts.movie_retention(movie_events(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full retention matrix by cohort date and day offset."""
    return cohorts.retention_matrix(movie_events(spark, data_dir))


def first_view_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, grouping viewers by the week of their first view."""
    return cohorts.first_view_cohorts(movie_events(spark, data_dir))


def time_to_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days to return for new and existing viewers."""
    return cohorts.time_to_return(movie_events(spark, data_dir))
