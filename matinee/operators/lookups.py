"""Lookup queries over stored events."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.operators import calendar
from matinee.operators.skew import bloom_prefilter
from matinee.schemas import EVENT


def filter_by_date(events: DataFrame, day: date) -> DataFrame:
    """Return all events for one UTC date, including late arrivals."""
    return calendar.filter_by_dates(events, [day]).select(*EVENT.names)


def filter_by_id(events: DataFrame, event_id: str) -> DataFrame:
    """Return all rows for one event id, including duplicates, without the ``event_time`` column."""
    return filter_by_ids(events, [event_id]).drop("event_time")


def filter_by_ids(events: DataFrame, ids: DataFrame | Collection[str]) -> DataFrame:
    """Return all rows for the given event ids, including duplicates.

    A short list is pushed down to the scan; a DataFrame with an ``event_id`` column may be of any size.
    """
    events = events.select(*EVENT.names)
    if isinstance(ids, DataFrame):
        # Both join inputs come directly from a shuffle, so AQE can split partitions skewed by a hot id.
        return bloom_prefilter(events, ids, ["event_id"]).join(
            ids, "event_id", "left_semi"
        )
    return events.filter(col("event_id").isin(*ids))


def get_user_events(events: DataFrame, user_id: str) -> DataFrame:
    """Return one user's events in time order. The store is sorted by user, so the scan skips most data per date."""
    return (
        events.filter(col("user_id") == user_id)
        .select(*EVENT.names)
        .orderBy("event_time", "event_id")
    )


def preview(events: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary events, reading as few files as possible."""
    return events.select(*EVENT.names).limit(num_rows)
