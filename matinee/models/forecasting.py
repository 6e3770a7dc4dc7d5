"""Seven-day forecast of daily views per movie."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    flatten,
    floor,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from matinee.functions.measures import safe_divide, total
from matinee.operators.audience import WEEK_DAYS
from matinee.operators.metrics import EventFacts
from matinee.runtime import checkpoint

HALF_LIFE_WEEKS = 8.0


def forecast_movie_views(
    events: DataFrame, cutoff: date, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return forecast and actual views for the seven days from ``cutoff``, for each movie with earlier views.

    The forecast is the service-wide weekday baseline times the movie's share of views. All past weeks are used,
    with exponential decay set by ``half_life_weeks``. The baseline is a weighted median, which is robust to
    outages. The share blends two estimates: one over all weeks, and one excluding the movie's peak week, because
    a premiere spike does not recur. The blend weight is fitted on the last week before the cutoff.
    """
    day, age = col("day"), col("age")
    # Age is in weeks: 0 for the week before the cutoff and -1 for the forecast week.
    views = checkpoint(
        EventFacts(events)
        .movie_views()
        .select("movie_id", datediff("event_date", lit(cutoff)).alias("day"), "views")
        .filter(day < WEEK_DAYS)
        .withColumn("age", -1 - floor(day / WEEK_DAYS))
    )
    decayed_views = col("views") * F.pow(0.5, age / half_life_weeks)
    movies = checkpoint(
        views.groupBy("movie_id", "age")
        .agg(
            total("views").alias("views"),
            collect_list(when(age < 1, struct("day", "views"))).alias("days"),
        )
        .groupBy("movie_id")
        .agg(
            F.max(age).alias("debut_age"),
            map_from_entries(flatten(collect_list("days"))).alias("by_day"),
            total(when(age == 0, col("views"))).alias("last_week"),
            _history(when(age >= 0, decayed_views)).alias("so_far"),
            _history(when(age >= 1, decayed_views)).alias("before_last_week"),
        )
        .filter("debut_age >= 0")
    )
    weight = _fit_blend_weight(movies.filter("debut_age >= 1"))
    overall_share, steady_share = _compute_view_shares(movies, "so_far")
    return (
        movies.withColumn("share", (1 - weight) * overall_share + weight * steady_share)
        .select(
            "*",
            posexplode(lit(_weekday_baseline_views(views, half_life_weeks))).alias(
                "day", "usual_views"
            ),
        )
        .select(
            "movie_id",
            date_add(lit(cutoff), day).alias("forecast_date"),
            zeroifnull(col("by_day")[day]).alias("actual_views"),
            zeroifnull(col("by_day")[day - WEEK_DAYS]).alias("last_week_views"),
            (col("share") * col("usual_views")).alias("forecast_views"),
        )
    )


def _history(weekly_views: Column) -> Column:
    """Sum a movie's weekly views, both with (``overall``) and without (``steady``) its peak week."""
    overall = total(weekly_views)
    return struct(
        overall.alias("overall"),
        (overall - zeroifnull(F.max(weekly_views))).alias("steady"),
    )


def _weekday_baseline_views(views: DataFrame, half_life_weeks: float) -> list[float]:
    """Return the weighted median of total views per weekday over the full history, starting at the cutoff's weekday."""
    totals = dict(views.filter("day < 0").groupBy("day").sum("views").collect())
    history_days = range(min(totals, default=-1), 0)

    def weighted_median(days: list[int]) -> float:
        weights = 2 ** (np.array(days) / WEEK_DAYS / half_life_weeks)
        return float(
            np.quantile(
                [totals.get(day, 0) for day in days],
                0.5,
                weights=weights,
                method="inverted_cdf",
            )
        )

    days_by_weekday = (
        [day for day in history_days if day % WEEK_DAYS == weekday]
        for weekday in range(WEEK_DAYS)
    )
    return [weighted_median(days or list(history_days)) for days in days_by_weekday]


def _compute_view_shares(
    movies: DataFrame, history_column: str
) -> tuple[Column, Column]:
    """Return each movie's share of the views in ``history_column``, with and without every movie's peak week."""
    overall = col(history_column)["overall"]
    steady = col(history_column)["steady"]
    overall_total, steady_total = movies.agg(F.sum(overall), F.sum(steady)).first()
    overall_share = safe_divide(overall, lit(overall_total or 0))
    return overall_share, steady / steady_total if steady_total else overall_share


def _fit_blend_weight(movies: DataFrame) -> float:
    """Fit the weight of the steady share to the last week's shares by least squares, clipped to [0, 1]."""
    overall, steady = _compute_view_shares(movies, "before_last_week")
    actual = col("last_week")
    delta = steady - overall
    weight = safe_divide(
        safe_divide(F.sum(delta * actual), F.sum(actual)) - F.sum(delta * overall),
        F.sum(delta * delta),
    )
    return min(1.0, max(0.0, movies.agg(weight).first()[0]))
