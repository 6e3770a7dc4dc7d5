"""Unsupervised user models: segmentation and anomaly detection for shared or automated accounts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
    zip_with,
)

from matinee.functions.measures import is_event_type
from matinee.functions.times import HOUR, period_number
from matinee.runtime import materialize
from matinee.schemas import DEVICE_TYPES, EVENT_TYPES, SEARCHED, STARTED

SEGMENTS = 5

# An account is flagged when the L2 norm of its positive robust z-scores reaches this threshold.
ANOMALY_THRESHOLD = 6.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Features are log-scaled, so this floor keeps differences under about 15% below one standard deviation.
_MIN_SPREAD = 0.15


def viewer_segments(events: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Cluster users with k-means on their share of events per event type and device type.

    ``squared_distance`` is the squared Euclidean distance to the centroid of the user's segment.
    """
    predicates = [f"event_type = '{name}'" for name in EVENT_TYPES] + [
        f"device_type = '{name}'" for name in DEVICE_TYPES
    ]
    shares = expr(
        f"array({', '.join(f'count_if({predicate}) / count(*)' for predicate in predicates)})"
    )
    users = materialize(
        events.groupBy("user_id").agg(
            count("*").alias("event_count"), shares.alias("shares")
        )
    )
    # k-means needs at least two distinct points.
    if not users.agg(F.min("shares") < F.max("shares")).first()[0]:
        assignments = users.withColumn("segment", lit(0))
    else:
        user_features = users.withColumn("features", array_to_vector(col("shares")))
        model = KMeans(
            k=segments, predictionCol="segment", maxIter=100, tol=1e-3, seed=0
        ).fit(user_features)
        assignments = model.transform(user_features)

    centroids = assignments.groupBy("segment").agg(
        array(*(avg(get("shares", index)) for index in range(len(predicates)))).alias(
            "centre"
        )
    )
    squared_diffs = zip_with(
        "shares", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # The centroids are small enough to broadcast: one row per segment.
    return assignments.join(broadcast(centroids), "segment").select(
        "user_id", "event_count", "segment", squared_distance.alias("squared_distance")
    )


def unusual_accounts(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute an anomaly score for each account and report the feature that contributes most.

    Features are standardized using the median and interquartile range, which are robust to outliers.
    Shared logins have many concurrent sessions and devices; bots have high event volume at all hours.
    """
    users = materialize(_build_account_features(events))
    feature_cols = [
        name for name in users.columns if name not in ("user_id", "event_count")
    ]
    quartiles = users.agg(
        *(percentile_approx(log1p(name), [0.25, 0.5, 0.75]) for name in feature_cols)
    ).first()

    # Down-weight daily averages based on few active days, since one busy day is weak evidence.
    shrinkage = col("active_days") / (col("active_days") + 1)
    z_scores = {}
    for name, (q1, median, q3) in zip(
        feature_cols, (values or (0, 0, 0) for values in quartiles), strict=True
    ):
        robust_std = max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD)
        z_score = greatest((log1p(name) - median) / robust_std, lit(0.0))
        z_scores[name] = z_score * shrinkage if name.endswith("_per_day") else z_score
    score = sqrt(sum(z_score * z_score for z_score in z_scores.values()))
    ranked = (
        struct(z_score.alias("excess"), lit(name).alias("trait"))
        for name, z_score in z_scores.items()
    )
    return users.withColumns(
        {
            "score": score,
            "is_unusual": score >= threshold,
            "main_trait": when(score > 0, greatest(*ranked).trait),
        }
    )


def _build_account_features(events: DataFrame) -> DataFrame:
    hour = period_number("event_time", HOUR)
    devices_sql = ", ".join(f"'{name}'" for name in DEVICE_TYPES)
    return (
        events.groupBy("user_id", "event_date", hour.alias("hour"))
        .agg(
            count("*").alias("events"),
            count_distinct(when(~is_event_type(SEARCHED), col("session_id"))).alias(
                "sessions"
            ),
            count_if(is_event_type(STARTED)).alias("starts"),
            expr(
                f"bit_or(shiftleft(1, CAST(array_position(array({devices_sql}), device_type) AS int))) AS devices"
            ),
        )
        .groupBy("user_id", "event_date")
        .agg(
            F.sum("events").alias("events"),
            F.sum("starts").alias("starts"),
            count("*").alias("hours"),
            F.max("sessions").alias("sessions"),
            bit_count(bit_or("devices")).alias("devices"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("active_days"),
            avg("events").alias("events_per_day"),
            avg("starts").alias("starts_per_day"),
            avg("hours").alias("hours_per_day"),
            avg("devices").alias("devices_per_day"),
            F.max("sessions").alias("peak_hourly_sessions"),
        )
    )
