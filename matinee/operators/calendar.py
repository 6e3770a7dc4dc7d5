"""Date filtering and time series gap filling."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)
from pyspark.sql.types import DateType

from matinee.functions.times import DAY


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [
        date.fromordinal(ordinal)
        for ordinal in range(start.toordinal(), end.toordinal() + 1)
    ]


def shift_dates(dates: Iterable[date], offsets: Iterable[int]) -> set[date]:
    """Shift each date by each offset in days, dropping results outside the supported date range."""
    ordinals = [day.toordinal() for day in dates]
    shifted = {ordinal + offset for offset in offsets for ordinal in ordinals}
    return {
        date.fromordinal(ordinal)
        for ordinal in shifted
        if 1 <= ordinal <= date.max.toordinal()
    }


def midnight(day: date) -> Column:
    """Return the start of ``day`` in UTC as a timestamp literal."""
    return lit(f"{day}T00:00:00Z").cast("timestamp")


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date column's value is in ``dates``."""
    literals = _format_date_literals(dates)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def create_dates_df(
    spark: SparkSession, dates: Iterable[date], column: str
) -> DataFrame:
    """Create a DataFrame with one row for each of ``dates``."""
    return spark.sql(
        f"SELECT explode(CAST(array({_format_date_literals(dates)}) AS array<date>)) AS {column}"
    )


def collect_distinct_dates(df: DataFrame, column: str = "event_date") -> list[date]:
    """Collect the sorted distinct dates in ``df``. Date cardinality is bounded, so they fit on the driver."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def filter_by_dates(events: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter events to the given dates.

    The ``event_date`` filter enables partition pruning in the event store. The ``event_time`` bounds enable
    predicate pushdown against Parquet statistics for tables that are not partitioned by date.
    """
    dates = sorted(dates)
    if not dates:
        return events.filter(lit(False))
    end = timestamp_seconds(unix_seconds(midnight(dates[-1])) + DAY)
    return events.filter(is_in_dates("event_date", dates)).filter(
        (col("event_time") >= midnight(dates[0])) & (col("event_time") < end)
    )


def build_spine(series: DataFrame, column: str, step: int = 1) -> DataFrame:
    """Build a date or integer spine from the min to the max ``column`` of an aggregated series, spaced by ``step``."""
    # Aggregating whole rows prevents column pruning, so Spark reuses the plan of ``series`` and avoids a second scan.
    row = struct(column, *(name for name in series.columns if name != column))
    bounds = series.agg(
        F.min(row)[column].alias("first"), F.max(row)[column].alias("last")
    )
    if isinstance(series.schema[column].dataType, DateType):
        days = bounds.select(
            explode(sequence(unix_date("first"), unix_date("last"), lit(step)))
        )
        return days.select(date_from_unix_date("col").alias(column))
    return bounds.select(explode(sequence("first", "last", lit(step))).alias(column))


def fill_gaps(series: DataFrame, column: str, step: int = 1) -> DataFrame:
    """Return one row per period, zero-filling the numeric columns of missing periods."""
    periods = build_spine(series, column, step).toDF("_period")
    return (
        periods.join(series, col("_period").eqNullSafe(col(column)), "left")
        .withColumn(column, col("_period"))
        .drop("_period")
        .fillna(0)
    )
