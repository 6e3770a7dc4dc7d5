"""Viewer retention and viewing completion models. Both train only on data from before a cutoff."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    floor,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from matinee.functions.measures import is_event_type, total
from matinee.functions.times import hour_of_day
from matinee.models.logistic import fit_probability, logit
from matinee.operators import calendar
from matinee.operators.skew import HotKeys
from matinee.runtime import materialize
from matinee.schemas import DEVICE_TYPES, FINISHED, STARTED, VIEWING_KEY

RETURN_DAYS = 7
RECENT_DAYS = 14
_HISTORY_DAYS = 28

# Pseudo-count for smoothing user and movie finish rates toward the global rate.
_PRIOR_VIEWINGS = 5
_HOURS_PER_DAYPART = 4


def predict_return(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each user with a start before ``cutoff`` has another in the following week.

    Training uses labels from the week before the cutoff and features from the history before that week.
    The output includes the actual outcome.
    """
    user_days = materialize(
        events.groupBy("user_id", "event_date").agg(
            count_if(is_event_type(STARTED)).alias("starts")
        )
    )
    features = [
        "log_recent_starts",
        "log_days_this_week",
        "log_days_this_month",
        "log_silence",
        "log_tenure",
    ]
    probability = fit_probability(
        _build_viewer_features(user_days, cutoff - timedelta(RETURN_DAYS)),
        features,
        "returned",
    )
    return _build_viewer_features(user_days, cutoff).select(
        "user_id", "recent_starts", "returned", probability.alias("return_probability")
    )


def _build_viewer_features(user_days: DataFrame, as_of_date: date) -> DataFrame:
    days_ago = datediff(lit(as_of_date), "event_date")
    has_starts = col("starts") > 0

    def log_start_days(lookback_days: int) -> Column:
        return log1p(count_if(has_starts & days_ago.between(1, lookback_days)))

    return (
        user_days.groupBy("user_id")
        .agg(
            bool_or(has_starts & (days_ago >= 1)).alias("is_viewer"),
            bool_or(has_starts & days_ago.between(1 - RETURN_DAYS, 0)).alias(
                "returned"
            ),
            total(when(days_ago.between(1, RECENT_DAYS), col("starts"))).alias(
                "recent_starts"
            ),
            log_start_days(RETURN_DAYS).alias("log_days_this_week"),
            log_start_days(_HISTORY_DAYS).alias("log_days_this_month"),
            log(F.min(when(days_ago >= 1, days_ago))).alias("log_silence"),
            log(least(F.max(days_ago), lit(_HISTORY_DAYS))).alias("log_tenure"),
        )
        .filter("is_viewer")
        .withColumn("log_recent_starts", log1p("recent_starts"))
    )


def predict_finish(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the finish probability and actual outcome of each viewing that starts on or after ``cutoff``.

    The features are the user's and the movie's historical finish rates, the device and the time of day.
    """
    cutoff_time = calendar.midnight(cutoff)
    first_start = F.min(
        when(is_event_type(STARTED), struct("event_time", "device_type"))
    )
    viewings = materialize(
        events.filter(is_event_type(STARTED, FINISHED))
        .groupBy(*VIEWING_KEY)
        .agg(
            first_start.alias("start"),
            bool_or(is_event_type(FINISHED)).alias("finished"),
            bool_or(is_event_type(FINISHED) & (col("event_time") < cutoff_time)).alias(
                "finished_before"
            ),
        )
        .filter("start IS NOT NULL")
        .withColumn("is_past", col("start.event_time") < cutoff_time)
    )
    starts = col("is_past").cast("int")
    finishes = (col("is_past") & col("finished_before")).cast("int")
    global_rate = viewings.agg((total(finishes) + 1) / (total(starts) + 2)).first()[0]

    examples = viewings
    for key in ("user_id", "movie_id"):
        counts = viewings.groupBy(key).agg(
            F.sum(starts).alias("tries"), F.sum(finishes).alias("finishes")
        )
        # Leave-one-out encoding: exclude each training viewing from its own rate to prevent target leakage.
        other_starts = col("tries") - starts
        other_finishes = col("finishes") - finishes
        smoothed_rate = (other_finishes + _PRIOR_VIEWINGS * global_rate) / (
            other_starts + _PRIOR_VIEWINGS
        )
        examples = HotKeys(viewings, [key]).join(examples, counts)
        examples = examples.withColumn(f"{key}_odds", logit(smoothed_rate)).drop(
            "tries", "finishes"
        )

    daypart = floor(hour_of_day("start.event_time") / _HOURS_PER_DAYPART)
    flags = {
        f"on_{device}": col("start.device_type") == device for device in DEVICE_TYPES
    }
    flags |= {
        f"daypart_{part}": daypart == part
        for part in range(1, 24 // _HOURS_PER_DAYPART)
    }
    examples = examples.withColumns(
        {name: flag.cast("double") for name, flag in flags.items()}
    )

    features = ["user_id_odds", "movie_id_odds", *flags]
    probability = fit_probability(
        examples.filter("is_past"), features, "finished_before"
    )
    return examples.filter("NOT is_past").select(
        *VIEWING_KEY, "finished", probability.alias("finish_probability")
    )
