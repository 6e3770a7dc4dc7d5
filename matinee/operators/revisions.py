"""Impact of late-arriving events, duplicates and outliers on the daily metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    count_if,
    element_at,
    flatten,
    greatest,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from matinee.functions import measures
from matinee.functions.measures import TOTAL_COLUMNS, is_event_type, safe_divide, total
from matinee.functions.times import utc_date
from matinee.operators.metrics import CHART_SIZE, top_movies
from matinee.operators.ranking import medians
from matinee.operators.retention import (
    AUDIENCE_COUNTS,
    RETENTION_DAYS,
    retention_shares,
)
from matinee.operators.skew import salted_join
from matinee.runtime import materialize
from matinee.schemas import STARTED

# A finish position above this multiple of the movie's median finish position is considered implausible.
MAX_OVERRUN_FACTOR = 3


def metric_revisions(events: DataFrame) -> DataFrame:
    """Compute each date's metrics as of the end of every ingestion date that contributed to them.

    Each event and user is attributed to the date on which it became known. Running totals then reconstruct every
    earlier snapshot without recomputing the metrics for each day.
    """
    keys = ["event_date", "as_of_date"]
    count_cols = [*TOTAL_COLUMNS, *AUDIENCE_COUNTS]
    ingested = events.withColumn("as_of_date", utc_date("ingested_at"))
    running_window = Window.partitionBy("event_date").orderBy("as_of_date")
    # Candidates are sorted by views descending, so a movie's first entry is its latest.
    ranked_ids = col("leaders.movie_id")
    top_entries = transform(
        F.slice(array_distinct(ranked_ids), 1, CHART_SIZE),
        lambda movie_id: element_at(
            "leaders", array_position(ranked_ids, movie_id).cast("int")
        ),
    )
    return (
        ingested.groupBy(*keys)
        .agg(*measures.event_totals())
        .unionByName(_audience_increments(ingested), allowMissingColumns=True)
        .unionByName(_top_movie_candidates(ingested), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *measures.sum_columns(*count_cols), collect_list("leader").alias("leaders")
        )
        .withColumns({name: F.sum(name).over(running_window) for name in count_cols})
        .withColumn(
            "leaders", sort_array(flatten(collect_list("leaders").over(running_window)))
        )
        .select(
            col("event_date").alias("metric_date"),
            "as_of_date",
            "processed",
            "dau",
            measures.avg_watch_time(),
            measures.view_conversion(),
            measures.format_top_movies(top_entries).alias("top_movies"),
            *retention_shares(),
        )
    )


def _top_movie_candidates(events: DataFrame) -> DataFrame:
    """Return the top movies by cumulative views among those that gained views on each ``as_of_date``.

    View counts only increase, so every top movie was a candidate on the last date on which it gained views.
    """
    keys = ["event_date", "as_of_date"]
    running_total = F.sum("count").over(
        Window.partitionBy("event_date", "movie_id").orderBy("as_of_date")
    )
    views = (
        events.filter(is_event_type(STARTED))
        .groupBy(*keys, "movie_id")
        .count()
        .withColumn("views", running_total)
    )
    return top_movies(views, keys).select(
        *keys, struct(-col("views"), "movie_id", "views").alias("leader")
    )


def _audience_increments(events: DataFrame) -> DataFrame:
    """Compute the increase in the audience counts of each ``event_date`` on each ``as_of_date``."""
    # Window partitions stay small: each user has at most one row per date.
    by_user = Window.partitionBy("user_id").orderBy(unix_date("event_date"))

    def get_retained_as_of_date(days: int) -> Column:
        start_as_of = col("cohort_size")
        return_as_of = F.min("cohort_size").over(by_user.rangeBetween(days, days))
        return when(
            start_as_of.isNotNull() & return_as_of.isNotNull(),
            greatest(start_as_of, return_as_of),
        )

    return (
        events.groupBy("user_id", "event_date")
        .agg(
            F.min("as_of_date").alias("dau"),
            F.min(when(is_event_type(STARTED), col("as_of_date"))).alias("cohort_size"),
        )
        .withColumns(
            {
                f"retained_d{days}": get_retained_as_of_date(days)
                for days in RETENTION_DAYS
            }
        )
        .unpivot("event_date", AUDIENCE_COUNTS, "counted_in", "as_of_date")
        .filter("as_of_date IS NOT NULL")
        .groupBy("event_date", "as_of_date")
        .agg(
            *(
                count_if(col("counted_in") == name).alias(name)
                for name in AUDIENCE_COUNTS
            )
        )
    )


def duplicate_impact(events: DataFrame) -> DataFrame:
    """Count duplicate rows per date, and compare watch time and conversion before and after deduplication.

    Deduplication keeps the earliest ingested row for each event id.
    """
    first_row = F.min(
        struct("ingested_at", "event_date", "event_type", "progress_seconds")
    )
    deduplicated = (
        events.groupBy("event_id").agg(first_row.alias("copy")).select("copy.*")
    )
    dedup_totals = deduplicated.groupBy("event_date").agg(*measures.event_totals())
    return (
        events.groupBy("event_date")
        .agg(*measures.event_totals())
        .join(
            dedup_totals.withColumnsRenamed(
                {name: f"unique_{name}" for name in TOTAL_COLUMNS}
            ),
            "event_date",
            "left",
        )
        .select(
            "event_date",
            "processed",
            (col("processed") - zeroifnull("unique_processed")).alias("surplus_rows"),
            (col("starts") - zeroifnull("unique_starts")).alias("surplus_starts"),
            measures.avg_watch_time(),
            safe_divide("unique_watch_sum", "unique_watch_count").alias(
                "unique_watch_time_seconds"
            ),
            measures.view_conversion(),
            safe_divide("unique_finishes", "unique_starts").alias(
                "unique_view_conversion"
            ),
        )
    )


def implausible_watch_times(
    events: DataFrame, max_overrun: float = MAX_OVERRUN_FACTOR
) -> DataFrame:
    """Count finish events with an implausible position per date, and compare watch time with and without them.

    Events do not include a movie's duration, so its median finish position is used as a proxy. Events from a
    player that reports milliseconds are counted as ``too_long``.
    """
    position = col("progress_seconds")
    count = col("count")
    finishes = materialize(
        events.filter(measures.has_watch_time())
        .groupBy("movie_id", "event_date", position)
        .count()
    )
    histogram = (
        finishes.filter(position > 0)
        .groupBy("movie_id", position)
        .agg(*measures.sum_columns("count"))
    )
    is_too_long = position > max_overrun * col("median")
    valid_count = when((position > 0) & ~is_too_long, count)
    return (
        salted_join(
            finishes,
            medians(histogram, ["movie_id"], "progress_seconds"),
            ["movie_id"],
            "left",
        )
        .groupBy("event_date")
        .agg(
            total(count).alias("watch_count"),
            total(when(position <= 0, count)).alias("not_positive"),
            total(when(is_too_long, count)).alias("too_long"),
            safe_divide(total(position * count), total(count)).alias(
                "avg_watch_time_seconds"
            ),
            safe_divide(total(position * valid_count), total(valid_count)).alias(
                "plausible_watch_time_seconds"
            ),
        )
    )
