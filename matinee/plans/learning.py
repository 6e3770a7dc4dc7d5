"""Models trained on stored events. Models that take a ``cutoff`` train only on events before that date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matinee.models import (
    accounts,
    communities,
    embeddings,
    forecasting,
    predictions,
    recommendations,
)
from matinee.sources.inputs import movie_events

CUTOFF = date(2025, 4, 7)


def recommend_movies(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unwatched movies for each viewer."""
    return recommendations.recommend_movies(movie_events(spark, data_dir), cutoff)


def predict_return(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each viewer returns within a week, and include the actual outcome."""
    return predictions.predict_return(movie_events(spark, data_dir), cutoff)


def predict_finish(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the completion probability of each new viewing, and include the actual outcome."""
    return predictions.predict_finish(movie_events(spark, data_dir), cutoff)


def forecast_movie_views(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual daily views per movie for the week starting at ``cutoff``."""
    return forecasting.forecast_movie_views(movie_events(spark, data_dir), cutoff)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by behaviour and device usage."""
    return accounts.viewer_segments(movie_events(spark, data_dir))


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per account to detect automated or shared usage."""
    return accounts.unusual_accounts(movie_events(spark, data_dir))


def movie_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of movies based on shared viewers."""
    return communities.movie_communities(movie_events(spark, data_dir))


def movie_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train embeddings on viewing sequences and return each movie's vector and nearest neighbours."""
    return embeddings.movie_embeddings(movie_events(spark, data_dir))
