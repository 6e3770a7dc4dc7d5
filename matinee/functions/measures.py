"""Predicates and aggregate expressions used to define the metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    transform,
    try_divide,
    when,
)

from matinee.schemas import FINISHED, PLAYBACK_TYPES, STARTED


def is_event_type(*event_types: str) -> Column:
    """Return whether ``event_type`` exactly matches one of ``event_types``."""
    return col("event_type").isin(*event_types)


def playback_rank() -> Column:
    """Return the event type's index in ``PLAYBACK_TYPES``, or null for non-playback events."""
    return coalesce(
        *(
            when(is_event_type(event_type), rank)
            for rank, event_type in enumerate(PLAYBACK_TYPES)
        )
    )


def has_watch_time() -> Column:
    """Return whether a row counts toward watch time, i.e. is a finish event with a playback position."""
    return is_event_type(FINISHED) & col("progress_seconds").isNotNull()


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


TOTAL_COLUMNS = ("processed", "starts", "finishes", "watch_sum", "watch_count")


def event_totals() -> list[Column]:
    """Return the aggregates in ``TOTAL_COLUMNS``. They are additive, so groups can be merged by summing."""
    return [
        count("*").alias("processed"),
        count_if(is_event_type(STARTED)).alias("starts"),
        count_if(is_event_type(FINISHED)).alias("finishes"),
        total(when(has_watch_time(), col("progress_seconds"))).alias("watch_sum"),
        count_if(has_watch_time()).alias("watch_count"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [total(name).alias(name) for name in columns]


def avg_watch_time() -> Column:
    """Compute mean watch time from ``TOTAL_COLUMNS``, avoiding an average of averages."""
    return safe_divide("watch_sum", "watch_count").alias("avg_watch_time_seconds")


def view_conversion() -> Column:
    """Compute finishes / starts from ``TOTAL_COLUMNS``. The events are not paired, so the ratio can exceed 1."""
    return safe_divide("finishes", "starts").alias("view_conversion")


def format_top_movies(top_movies: Column | str) -> Column:
    """Format an array of ``(movie_id, views)`` structs as a string like ``a:3 b:1``."""
    entries = transform(
        top_movies, lambda entry: concat(entry.movie_id, lit(":"), entry.views)
    )
    return array_join(entries, " ")
