"""Cohort and retention metrics.

A date's cohort is every user, new or returning, who started a view that day. A user counts as retained on day
``n`` if they start a view exactly ``n`` days later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    map_from_entries,
    posexplode,
    product,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
)

from matinee.functions.measures import is_event_type, safe_divide
from matinee.operators import activity
from matinee.operators.skew import HotKeys
from matinee.schemas import STARTED

RETENTION_DAYS = (1, 7)
AUDIENCE_COUNTS = (
    "dau",
    "cohort_size",
    *(f"retained_d{days}" for days in RETENTION_DAYS),
)


def user_days(events: DataFrame) -> DataFrame:
    """Select the columns needed for audience metrics: event date, user id and a view-start flag."""
    return events.select(
        "event_date", "user_id", is_event_type(STARTED).alias("started")
    )


def daily_audience(
    user_activity: DataFrame, offsets: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute exact ``dau``, ``cohort_size`` and ``retained_d<n>`` (one per offset) for each date with activity.

    ``user_activity`` has the schema of ``user_days`` and may contain duplicates.
    """
    return (
        activity.build_lookahead_masks(
            user_activity, max(offsets), active=lit(True), started=col("started")
        )
        .filter(activity.is_active_on_all("active", 0))
        .groupBy("event_date")
        .agg(
            *(
                count_if(cond).alias(name)
                for name, cond in _membership_conditions(
                    "active", "started", offsets
                ).items()
            )
        )
    )


def audience_increments(new_days: DataFrame, existing_days: DataFrame) -> DataFrame:
    """Compute the increase in the ``daily_audience`` counts from adding ``new_days`` to ``existing_days``.

    ``existing_days`` only needs rows for the same users, from a week before each new row to a week after.
    """
    all_days = new_days.withColumn("known", lit(False)).unionByName(
        existing_days.withColumn("known", lit(True))
    )
    started = col("started")
    is_existing = col("known")
    flags = {
        "active": lit(True),
        "started": started,
        "was_active": is_existing,
        "had_started": started & is_existing,
    }
    current = _membership_conditions("active", "started", RETENTION_DAYS)
    previous = _membership_conditions("was_active", "had_started", RETENTION_DAYS)
    return (
        activity.build_lookahead_masks(all_days, max(RETENTION_DAYS), **flags)
        .filter(activity.is_active_on_all("active", 0))
        .groupBy("event_date")
        .agg(
            *(
                count_if(current[name] & ~previous[name]).alias(name)
                for name in AUDIENCE_COUNTS
            )
        )
        .filter(greatest(*AUDIENCE_COUNTS) > 0)
    )


def _membership_conditions(
    active_col: str, started_col: str, offsets: Sequence[int]
) -> dict[str, Column]:
    """Return the condition for including a user in each audience count, given the two bitmask columns."""
    retained = {
        f"retained_d{days}": activity.is_active_on_all(started_col, 0, days)
        for days in offsets
    }
    return {
        "dau": activity.is_active_on_all(active_col, 0),
        "cohort_size": activity.is_active_on_all(started_col, 0),
    } | retained


def retention_shares(offsets: Sequence[int] = RETENTION_DAYS) -> list[Column]:
    """Return a ``d<n>`` retention rate column for each offset, computed from the ``daily_audience`` counts."""
    return [
        safe_divide(f"retained_d{days}", "cohort_size").alias(f"d{days}")
        for days in offsets
    ]


def retention(events: DataFrame, offsets: Sequence[int] = RETENTION_DAYS) -> DataFrame:
    """Compute each date's cohort size, with the retained user count and retention rate for each offset."""
    audience = (
        daily_audience(user_days(events), offsets)
        .drop("dau")
        .withColumnRenamed("event_date", "cohort_date")
    )
    return audience.select("*", *retention_shares(offsets))


def viewer_cohort(events: DataFrame) -> DataFrame:
    """Return one row per cohort date and user, with the cohort size."""
    starts = events.filter(is_event_type(STARTED))
    cohort = starts.select(col("event_date").alias("cohort_date"), "user_id").distinct()
    cohort_sizes = cohort.groupBy("cohort_date").agg(count("*").alias("cohort_size"))
    # Small enough to broadcast: one row per date.
    return cohort.join(broadcast(cohort_sizes), "cohort_date")


def retained_users(
    events: DataFrame, offsets: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Return the retained users per cohort date and offset, with their number of view starts on the return date."""
    start_counts = (
        events.filter(is_event_type(STARTED)).groupBy("event_date", "user_id").count()
    )
    returns = start_counts.withColumn("day_offset", explode(lit(list(offsets)))).select(
        date_sub("event_date", "day_offset").alias("base_date"),
        "day_offset",
        "user_id",
        col("count").alias("return_starts"),
    )
    cohorts = start_counts.select(col("event_date").alias("base_date"), "user_id")
    return returns.join(cohorts, ["base_date", "user_id"], "left_semi").select(
        *returns.columns
    )


def movie_retention(
    events: DataFrame, offsets: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute retention per movie, across all dates on which it was started.

    A user counts once for each date on which they started the movie, and is retained by starting any movie.
    """
    lookahead = max(offsets)
    join_keys = ["user_id", "first_day"]
    epoch_day = unix_date("event_date")
    starts = events.filter(is_event_type(STARTED)).withColumn(
        "first_day", activity.block_start(epoch_day, lookahead)
    )
    viewer_days = starts.select(*join_keys, "event_date", "movie_id").distinct()
    retained = (
        count_if(activity.is_active_on_all("started", days)).alias(f"retained_d{days}")
        for days in offsets
    )
    return (
        HotKeys(starts, join_keys)
        .join(
            viewer_days,
            activity.build_activity_masks(starts, lookahead, started=lit(True)),
        )
        .withColumn(
            "started", expr("shiftright(started, unix_date(event_date) - first_day)")
        )
        .groupBy("movie_id")
        .agg(count("*").alias("cohort_size"), *retained)
        .select("*", *retention_shares(offsets))
        .withColumnRenamed("cohort_size", "viewer_days")
    )


def retention_matrix(events: DataFrame) -> DataFrame:
    """Count retained users for every cohort date and every later date up to the last event.

    For each date on which a user started a view, the bits of that user's activity masks are summed into one row
    of counters, so date pairs are generated only after aggregation.
    """
    block_days = activity.days_per_block(0)
    masks = activity.build_activity_masks(
        events.filter(is_event_type(STARTED)), 0, started=lit(True)
    )
    # Window partitions stay small: each user has one mask per 63 days.
    forward_window = (
        Window.partitionBy("user_id")
        .orderBy("first_day")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    bit_sums = ", ".join(f"sum(getbit(started, {bit}))" for bit in range(block_days))
    counts = (
        masks.withColumn(
            "blocks", collect_list(struct("first_day", "started")).over(forward_window)
        )
        .withColumn("position", explode(sequence(lit(0), lit(block_days - 1))))
        .filter("getbit(started, position) = 1")
        .selectExpr(
            "date_from_unix_date(first_day + position) AS base_date", "inline(blocks)"
        )
        .groupBy("base_date", "first_day")
        .agg(expr(f"array({bit_sums})").alias("users"))
        .select(
            "base_date", "first_day", posexplode("users").alias("position", "users")
        )
        .selectExpr(
            "base_date",
            "first_day + position - unix_date(base_date) AS offset",
            "users",
        )
    )
    last_offset = datediff(_last_date(events), "base_date")
    return (
        _retention_curves(counts, "base_date", last_offset)
        .filter("offset > 0")
        .selectExpr(
            "base_date",
            "date_add(base_date, offset) AS check_date",
            "offset AS day_offset",
            "cohort_size",
            "users AS retained",
            "retention_rate",
        )
    )


def first_view_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention of new viewers, grouped into cohorts by the week of their first view start."""
    starts = events.filter(is_event_type(STARTED))
    counts = (
        starts.select("user_id", trunc("event_date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("offset"),
        )
        .agg(count("*").alias("users"))
    )
    last_offset = (datediff(_last_date(events), "cohort_week") / 7).cast("int")
    return _retention_curves(counts, "cohort_week", last_offset).withColumnsRenamed(
        {"offset": "week_offset", "users": "active_users"}
    )


def time_to_return(events: DataFrame) -> DataFrame:
    """Estimate the share of viewers who return within n days, separately for their first and later active days.

    Day-n retention is 0 until day n is reached. This Kaplan-Meier estimate instead treats viewers who have not
    yet returned as right-censored. Each curve has one row per observed time to return.
    """
    # Window partitions stay small: at most one row per date for a user, and one per duration for a curve.
    by_user = Window.partitionBy("user_id").orderBy("event_date")
    by_curve = Window.partitionBy("is_first_day")
    return_date = col("comeback")
    return (
        events.filter(is_event_type(STARTED))
        .select("user_id", "event_date")
        .distinct()
        .withColumns(
            {
                "is_first_day": row_number().over(by_user) == 1,
                "comeback": lead("event_date").over(by_user),
            }
        )
        .withColumn(
            "days", datediff(coalesce(return_date, _last_date(events)), "event_date")
        )
        .groupBy("is_first_day", "days")
        .agg(count("*").alias("waiting"), count(return_date).alias("returned"))
        .withColumn("waiting", F.sum("waiting").over(by_curve.orderBy(desc("days"))))
        .filter("returned > 0")
        .withColumn(
            "share_back",
            1 - product(expr("1 - returned / waiting")).over(by_curve.orderBy("days")),
        )
    )


def _last_date(events: DataFrame) -> Column:
    return events.agg(F.max("event_date")).scalar()


def _retention_curves(
    counts: DataFrame, cohort_col: str, last_offset: Column
) -> DataFrame:
    """Build each cohort's retention curve, zero-filling ``users`` at missing offsets. Offset 0 is the cohort size."""
    return (
        counts.groupBy(cohort_col)
        .agg(map_from_entries(collect_list(struct("offset", "users"))).alias("curve"))
        .withColumn("last_offset", last_offset)
        .withColumn("offset", explode(sequence(lit(0), "last_offset")))
        .selectExpr(
            cohort_col,
            "offset",
            "curve[0] AS cohort_size",
            "coalesce(curve[offset], 0) AS users",
        )
        .withColumn("retention_rate", safe_divide("users", "cohort_size"))
    )
