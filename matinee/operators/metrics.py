"""The five daily metrics: active users, watch time, conversion, top movies and retention.

Dates are UTC, duplicate rows are counted, strings are matched exactly, and undefined values are 0 or an empty list.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    sort_array,
    struct,
)

from matinee.functions import measures
from matinee.functions.measures import TOTAL_COLUMNS, is_event_type
from matinee.operators import calendar, retention
from matinee.operators.ranking import top_per_group
from matinee.operators.retention import RETENTION_DAYS
from matinee.schemas import STARTED

CHART_SIZE = 10

Dates = Collection[date] | None


class DailyFacts(Protocol):
    """Input to the daily metrics, backed by raw events or stored rollups. ``dates=None`` selects all dates."""

    def totals(self, dates: Dates = None) -> DataFrame:
        """Return ``TOTAL_COLUMNS`` per ``event_date``."""

    def movie_views(self, dates: Dates = None) -> DataFrame:
        """Return ``views`` per ``event_date`` and ``movie_id``."""

    def audience(self, dates: Dates = None) -> DataFrame:
        """Return ``AUDIENCE_COUNTS`` per ``event_date``."""


class GrowingFacts(DailyFacts, Protocol):
    """``DailyFacts`` with per-date change tracking."""

    def revisions(self, since: date = date.min) -> dict[str, str]:
        """Map each date with events ingested on or after ``since`` to a token that changes whenever more arrive."""


@dataclass(frozen=True)
class EventFacts:
    """``GrowingFacts`` computed directly from raw events."""

    events: DataFrame

    def totals(self, dates: Dates = None) -> DataFrame:
        return self._on(dates).groupBy("event_date").agg(*measures.event_totals())

    def movie_views(self, dates: Dates = None) -> DataFrame:
        starts = self._on(dates).filter(is_event_type(STARTED))
        return starts.groupBy("event_date", "movie_id").agg(F.count("*").alias("views"))

    def audience(self, dates: Dates = None) -> DataFrame:
        if dates is None:
            return retention.daily_audience(retention.user_days(self.events))
        user_days = retention.user_days(
            self._on(calendar.shift_dates(dates, (0, *RETENTION_DAYS)))
        )
        return retention.daily_audience(user_days).filter(
            calendar.is_in_dates("event_date", dates)
        )

    def revisions(self, since: date = date.min) -> dict[str, str]:
        # Row counts, unlike ingestion timestamps, also detect a write that started early but committed late.
        counts = (
            self.events.filter(col("ingested_at") >= calendar.midnight(since))
            .groupBy("event_date")
            .count()
        )
        return {str(day): str(count) for day, count in counts.collect()}

    def _on(self, dates: Dates) -> DataFrame:
        return (
            self.events
            if dates is None
            else calendar.filter_by_dates(self.events, dates)
        )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Compute the exact distinct user count and the event count for each date."""
    return events.groupBy("event_date").agg(
        count_distinct("user_id").alias("dau"), F.count("*").alias("processed")
    )


def avg_watch_time(facts: DailyFacts) -> DataFrame:
    """Compute the daily mean playback position of finish events, with the underlying count and sum."""
    return facts.totals().select(
        "event_date", "watch_count", "watch_sum", measures.avg_watch_time()
    )


def view_conversion(facts: DailyFacts) -> DataFrame:
    """Compute the daily ratio of finishes to starts."""
    return facts.totals().select(
        "event_date", "starts", "finishes", measures.view_conversion()
    )


def top_movies(
    views: DataFrame, keys: Sequence[str] = ("event_date",), size: int = CHART_SIZE
) -> DataFrame:
    """Return the most viewed movies in each group, breaking ties by ascending id."""
    ranked = top_per_group(views, keys, [desc("views"), "movie_id"], size)
    return ranked.select(*keys, "place", "movie_id", "views")


def summarize(
    keys: Sequence[str], totals: DataFrame, views: DataFrame, *extra_metrics: DataFrame
) -> DataFrame:
    """Return one row per group with its ``TOTAL_COLUMNS``, its ``top_movies`` and the columns of ``extra_metrics``.

    Each input is reduced to at most ``CHART_SIZE`` rows per group, so a single aggregation over their union
    replaces a chain of outer joins. Missing metrics default to 0.
    """
    entry = struct("place", struct("movie_id", "views").alias("movie"))
    combined = top_movies(views, keys).select(*keys, entry.alias("entry"))
    for df in (totals, *extra_metrics):
        combined = combined.unionByName(df, allowMissingColumns=True)
    metric_cols = [name for name in combined.columns if name not in (*keys, "entry")]
    ranked_movies = sort_array(collect_list("entry"))["movie"]
    return combined.groupBy(*keys).agg(
        *measures.sum_columns(*metric_cols), ranked_movies.alias("top_movies")
    )


def daily_metrics(
    facts: DailyFacts, dates: Dates = None, retention_only: Collection[date] = ()
) -> DataFrame:
    """Compute all five metrics and the ``processed`` count for each of ``dates``, including dates with no events.

    By default the dates span the first to the last event. Dates in ``retention_only`` that have events also
    get a row, with only ``dau`` and retention populated. ``top_movies`` is an array.
    """
    totals = facts.totals(dates)
    if dates is None:
        audience = facts.audience()
        date_spine = calendar.build_spine(totals, "event_date")
    else:
        audience = facts.audience({*dates, *retention_only})
        date_spine = calendar.create_dates_df(totals.sparkSession, dates, "event_date")
    return summarize(
        ["event_date"], totals, facts.movie_views(dates), audience, date_spine
    ).select(
        col("event_date").alias("metric_date"),
        "processed",
        "dau",
        measures.avg_watch_time(),
        measures.view_conversion(),
        "top_movies",
        *retention.retention_shares(),
    )


def device_metrics_cube(events: DataFrame) -> DataFrame:
    """Compute active users, watch time and conversion by date and device, with subtotals and a grand total."""
    per_user = events.groupBy("event_date", "device_type", "user_id").agg(
        *measures.event_totals()
    )
    grain = get(
        lit(["date_device", "date", "device", "all"]), grouping_id().cast("int")
    )
    return (
        per_user.cube("event_date", "device_type")
        .agg(
            grain.alias("grain"),
            count_distinct("user_id").alias("active_users"),
            *measures.sum_columns(*TOTAL_COLUMNS),
        )
        .filter("processed > 0")
        .select(
            "grain",
            "event_date",
            "device_type",
            "processed",
            "active_users",
            measures.avg_watch_time(),
            measures.view_conversion(),
        )
    )
