"""Approximate metrics computed from mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_from_unix_date,
    desc,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    when,
)

from matinee.functions import measures, sketches
from matinee.functions.measures import is_event_type, safe_divide
from matinee.operators import activity
from matinee.operators.audience import MONTH_DAYS, WEEK_DAYS
from matinee.operators.retention import RETENTION_DAYS
from matinee.runtime import checkpoint
from matinee.schemas import STARTED

HEAVY_USER_SHARE = 0.005

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch tracking this many users has a count error of at most 0.03% of the rows.
_MAX_TRACKED_USERS = 10_000
_COUNT_ERROR = 0.0003


def approx_retention(events: DataFrame) -> DataFrame:
    """Estimate each cohort's size and day-1 and day-7 retention from sketches of the cohort and its retained users.

    Retained users are identified from their activity bitmasks. Unlike intersecting two daily sketches, this
    loses no accuracy when a small cohort is followed by a high-traffic date.
    """

    def estimate_users(*offsets: int) -> Column:
        return hll_sketch_estimate(
            sketches.user_counter(among=activity.is_active_on_all("started", *offsets))
        )

    rates = (
        least(safe_divide(estimate_users(0, n), estimate_users(0)), lit(1.0)).alias(
            f"d{n}_estimate"
        )
        for n in RETENTION_DAYS
    )
    return (
        activity.build_lookahead_masks(
            events.filter(is_event_type(STARTED)),
            max(RETENTION_DAYS),
            started=lit(True),
        )
        .filter(activity.is_active_on_all("started", 0))
        .groupBy(col("event_date").alias("cohort_date"))
        .agg(estimate_users(0).alias("cohort_estimate"), *rates)
    )


def approx_rolling_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate rolling weekly, rolling monthly and cumulative users from one ``user_sketch`` per ``event_date``.

    Each date merges the sketches of its trailing 30 days with those of the 30-day blocks that ended before it.
    """
    states = checkpoint(
        daily_sketches.select(unix_date("event_date").alias("day"), "user_sketch")
    )
    last_day = lit(states.agg(F.max("day")).first()[0]).cast("int")
    day = col("day")
    trailing_sketches = states.select(
        posexplode(sequence(day, least(day + MONTH_DAYS - 1, last_day))).alias(
            "age", "day"
        ),
        "user_sketch",
    )
    block_sketches = (
        states.groupBy((day - pmod(day, lit(MONTH_DAYS)) + MONTH_DAYS).alias("day"))
        .agg(hll_union_agg("user_sketch").alias("user_sketch"))
        .filter(day <= last_day)
        .withColumn("day", explode(sequence(day, last_day)))
    )
    filters = {
        "wau_estimate": f"age < {WEEK_DAYS}",
        "mau_estimate": f"age < {MONTH_DAYS}",
        "total_estimate": "true",
    }
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(expr(condition), col("user_sketch")))
        ).alias(name)
        for name, condition in filters.items()
    )
    all_sketches = trailing_sketches.unionByName(
        block_sketches, allowMissingColumns=True
    )
    return all_sketches.groupBy(date_from_unix_date(day).alias("event_date")).agg(
        *estimates
    )


def approx_audience_overlap(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Estimate both audience sizes, their union and their intersection for each pair of the most started movies."""
    starts = events.filter(is_event_type(STARTED))
    top_movies = (
        starts.groupBy("movie_id")
        .count()
        .orderBy(desc("count"), "movie_id")
        .limit(top_k)
    )
    union_sketch = theta_union("a.users", "b.users", sketches.SET_PRECISION)
    return (
        starts.join(broadcast(top_movies), "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(sketches.build_user_sketch().alias("users"))
        .agg(sort_array(collect_list(struct("movie_id", "users"))).alias("leaders"))
        .select("leaders", posexplode("leaders").alias("index", "a"))
        .select("a", explode(F.slice("leaders", col("index") + 2, top_k)).alias("b"))
        .select(
            col("a.movie_id").alias("movie_a"),
            col("b.movie_id").alias("movie_b"),
            theta_sketch_estimate("a.users").alias("audience_a"),
            theta_sketch_estimate("b.users").alias("audience_b"),
            theta_sketch_estimate(union_sketch).alias("either_estimate"),
            sketches.estimate_user_overlap("a.users", "b.users").alias("both_estimate"),
        )
    )


def approx_watch_time_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentile of watch time, which are robust to outlier positions."""
    quantiles = percentile_approx(
        "progress_seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        events.filter(measures.has_watch_time())
        .groupBy("event_date")
        .agg(count("*").alias("watch_count"), quantiles.alias("q"))
        .selectExpr(
            "event_date", "watch_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def approx_heavy_users(
    events: DataFrame, min_share: float = HEAVY_USER_SHARE
) -> DataFrame:
    """Find users with more than ``min_share`` of all events. May include false positives just below the threshold."""
    threshold = min_share - _COUNT_ERROR
    if threshold <= _COUNT_ERROR:
        raise ValueError(
            f"A share of {min_share} is too close to the error of the sketch."
        )
    max_users = int(1 / (threshold - _COUNT_ERROR))
    # Pre-aggregate the per-partition sketches into 256 groups so that no single task has to merge them all.
    return (
        events.groupBy(pmod(spark_partition_id(), lit(256)))
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {_MAX_TRACKED_USERS}) AS state"),
            count("*").alias("rows"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(state, {_MAX_TRACKED_USERS}) AS state"),
            F.sum("rows").alias("total_events"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(state, {max_users})) AS (user_id, events_estimate)",
            "total_events",
        )
        .filter(col("events_estimate") >= col("total_events") * threshold)
    )
