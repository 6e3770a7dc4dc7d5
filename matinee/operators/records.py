"""Serving table records: one JSON value per date and metric name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    forall,
    lit,
    max_by,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from matinee.functions import strict_json
from matinee.functions.measures import format_top_movies
from matinee.schemas import METRIC_KEY

# Metric names in the serving table. The first three are numeric scalars.
NUMBER_METRICS = ("dau", "avg_watch_time_seconds", "view_conversion")
TOP_MOVIES = "top_movies"
RETENTION = "retention"
RETENTION_SHARES = ("d1", "d7")

DRIFT_TOLERANCE = 1e-6


def to_records(metrics: DataFrame) -> DataFrame:
    """Unpivot each row of ``daily_metrics`` into five records."""
    values = [
        *(
            col(name).cast("double").cast("string").alias(name)
            for name in NUMBER_METRICS
        ),
        to_json(TOP_MOVIES).alias(TOP_MOVIES),
        to_json(struct(*RETENTION_SHARES)).alias(RETENTION),
    ]
    return metrics.select("metric_date", *values).unpivot(
        "metric_date", None, "metric_name", "metric_value"
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the record with the highest ``write_id`` for each key, regardless of writer timestamps."""
    latest = max_by(struct("metric_value", "computed_at"), "write_id")
    return (
        writes.groupBy(*METRIC_KEY)
        .agg(latest.alias("latest"))
        .select(*METRIC_KEY, "latest.*")
    )


def with_typed_values(records: DataFrame) -> DataFrame:
    """Add ``number``, ``chart`` and ``shares``. Each is null unless both the metric name and JSON schema match."""
    name, value = col("metric_name"), col("_json")

    def parse_movie_entry(item: Column) -> Column:
        fields = strict_json.extract_fields(item, texts=["movie_id"], others=["views"])
        return _strict_struct(
            item,
            movie_id=fields.movie_id,
            views=strict_json.as_integer(fields.views, "long"),
        )

    fields = strict_json.extract_fields(value, others=RETENTION_SHARES)
    rates = _strict_struct(
        value, **{day: strict_json.as_number(fields[day]) for day in RETENTION_SHARES}
    )
    return (
        strict_json.with_parsed(records, "metric_value", "_json")
        .withColumns(
            {
                "number": when(
                    name.isin(*NUMBER_METRICS), strict_json.as_number(value)
                ),
                "chart": when(
                    name == TOP_MOVIES,
                    transform(strict_json.items(value), parse_movie_entry),
                ),
                "shares": when(name == RETENTION, rates),
            }
        )
        .withColumn(
            "chart",
            when(forall("chart", lambda entry: entry.isNotNull()), col("chart")),
        )
        .drop("_json")
    )


def _strict_struct(value: Column, **fields: Column) -> Column:
    """Return ``fields`` as a struct, or null if any is null or the JSON object ``value`` has extra fields."""
    is_valid = strict_json.count_fields(value) == len(fields)
    for field in fields.values():
        is_valid &= field.isNotNull()
    return when(
        is_valid, struct(*(field.alias(name) for name, field in fields.items()))
    )


def from_records(records: DataFrame) -> DataFrame:
    """Pivot records into one typed row per ``metric_date``. Missing or malformed metrics are null."""
    numbers = {
        name: when(col("metric_name") == name, col("number")) for name in NUMBER_METRICS
    }
    return (
        with_typed_values(records)
        .groupBy("metric_date")
        .agg(
            *(F.max(number).alias(name) for name, number in numbers.items()),
            F.max("chart").alias(TOP_MOVIES),
            *(F.max(f"shares.{day}").alias(day) for day in RETENTION_SHARES),
        )
    )


def to_readable_metrics(records: DataFrame) -> DataFrame:
    """Return the output of ``from_records`` with the top movies formatted as a string."""
    return from_records(records).withColumn(TOP_MOVIES, format_top_movies(TOP_MOVIES))


def dashboard(records: DataFrame, event_counts: DataFrame) -> DataFrame:
    """Join the output of ``to_readable_metrics`` with ``event_counts``, a table of (date, count) rows."""
    return event_counts.toDF("metric_date", "processed").join(
        to_readable_metrics(records), "metric_date", "right"
    )


def with_headline_value(records: DataFrame) -> DataFrame:
    """Add a ``headline`` summary of each record: its scalar value, total top-movie views, or day-1 retention."""
    total_views = aggregate("chart", lit(0.0), lambda acc, entry: acc + entry.views)
    headline = coalesce("number", total_views, "shares.d1")
    return with_typed_values(records).select(
        *records.columns, headline.alias("headline")
    )


def chart_points(records: DataFrame) -> DataFrame:
    """Explode records into one row per numeric value, with its position in ``place`` and its label in ``entry``."""

    def make_point(label: Column, amount: Column) -> Column:
        return struct(
            label.cast("string").alias("entry"), amount.cast("double").alias("amount")
        )

    number, rates = col("number"), col("shares")
    points = coalesce(
        when(number.isNotNull(), array(make_point(lit(None), number))),
        when(
            rates.isNotNull(),
            array(*(make_point(lit(day), rates[day]) for day in RETENTION_SHARES)),
        ),
        transform("chart", lambda entry: make_point(entry.movie_id, entry.views)),
    )
    return (
        with_typed_values(records)
        .select(*METRIC_KEY, posexplode(points).alias("index", "point"))
        .select(*METRIC_KEY, (col("index") + 1).alias("place"), "point.*")
    )


def detect_drift(
    metrics: DataFrame, records: DataFrame, tolerance: float = DRIFT_TOLERANCE
) -> DataFrame:
    """Compare recomputed ``metrics`` with stored ``records``, marking each numeric value current, stale or missing."""
    measures = [*NUMBER_METRICS, *RETENTION_SHARES]
    recomputed = metrics.unpivot("metric_date", measures, "measure", "fresh_value")
    stored = from_records(records).unpivot(
        "metric_date", measures, "measure", "stored_value"
    )
    status = (
        when(col("stored_value").isNull(), "missing")
        .when(F.abs(col("stored_value") - col("fresh_value")) <= tolerance, "current")
        .otherwise("stale")
    )
    return recomputed.join(stored, ["metric_date", "measure"], "left").withColumn(
        "verdict", status
    )
