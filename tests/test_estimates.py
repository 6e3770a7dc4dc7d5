"""Tests for the error bounds of approximate metrics, including inputs too large for sketches to be exact."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from matinee.operators import calendar, estimates
from matinee.operators.rollups import USERS
from matinee.schemas import FINISHED, STARTED
from matinee.sources import inputs
from tests.support import collect_normalized_rows


@pytest.fixture(scope="module", params=["odd", "large"])
def data(request, spark, odd_dir):
    """Return events as both a DataFrame and a list of tuples.

    The large dataset has a tiny cohort between dates with 300,000 start events each.
    """
    if request.param == "odd":
        events_df = inputs.movie_events(spark, odd_dir)
    else:
        events_df = spark.range(1_000_100).selectExpr(
            "date_add(DATE '2025-03-01', if(id >= 1000000, 7, array(0, 1, 8)[CAST(id % 3 AS int)])) AS event_date",
            "CASE WHEN id % 190 = 0 THEN '' WHEN id % 260 = 1 THEN 'nearly heavy'"
            " ELSE string(pmod(hash(id), 900000)) END AS user_id",
            "string(floor(log2(1 + pmod(hash(id, 1), 5000)))) AS movie_id",
            f"if(id % 10 = 9, '{FINISHED}', '{STARTED}') AS event_type",
            "hash(id, 2) AS progress_seconds",
            "timestamp_seconds(unix_date(event_date) * 86400L) AS event_time",
        )
    table = events_df.select(
        "event_date", "user_id", "movie_id", "event_type", "progress_seconds"
    ).toArrow()
    return events_df, list(zip(*table.to_pydict().values(), strict=True))


def is_within_tolerance(estimate, exact, rel_tol):
    return abs(estimate - exact) <= (max(1, rel_tol * exact) if exact else 0)


def group_into_sets(pairs):
    users_by_key = defaultdict(set)
    for key, user in pairs:
        users_by_key[key].add(user)
    return users_by_key


def test_retention_is_within_three_percentage_points(data):
    events_df, rows = data
    cohorts = group_into_sets(
        (day, user) for day, user, _, event_type, _ in rows if event_type == STARTED
    )
    actual = collect_normalized_rows(estimates.approx_retention(events_df))
    assert [row[0] for row in actual] == sorted(cohorts)
    for day, cohort_size, *retention_rates in actual:
        assert is_within_tolerance(cohort_size, len(cohorts[day]), 0.02)
        for offset, rate in zip((1, 7), retention_rates, strict=True):
            later_cohort = cohorts.get(day + timedelta(offset), set())
            assert rate == pytest.approx(
                len(cohorts[day] & later_cohort) / len(cohorts[day]),
                abs=0.03 if later_cohort else 0,
            )


def test_rolling_active_users_are_within_three_percent(data):
    events_df, rows = data
    users_by_date = group_into_sets(row[:2] for row in rows)
    actual = collect_normalized_rows(
        estimates.approx_rolling_active_users(USERS.partial(events_df))
    )
    assert [row[0] for row in actual] == calendar.date_range(
        min(users_by_date), max(users_by_date)
    )
    for day, *window_estimates in actual:
        for window_days, estimate in zip((7, 30, 9_999), window_estimates, strict=True):
            active_users = set().union(
                *(
                    users
                    for event_date, users in users_by_date.items()
                    if 0 <= (day - event_date).days < window_days
                )
            )
            assert is_within_tolerance(estimate, len(active_users), 0.03)


def test_audience_overlap_is_within_tolerance(data):
    events_df, rows = data
    starts = [
        (movie, user) for _, user, movie, event_type, _ in rows if event_type == STARTED
    ]
    audiences = group_into_sets(starts)
    view_counts = Counter(movie for movie, _ in starts)
    top_movies = sorted(
        sorted(view_counts, key=lambda movie: (-view_counts[movie], movie))[:10]
    )
    actual = collect_normalized_rows(estimates.approx_audience_overlap(events_df))
    assert [row[:2] for row in actual] == list(combinations(top_movies, 2))
    for movie_a, movie_b, size_a, size_b, union_size, intersection_size in actual:
        a, b = audiences[movie_a], audiences[movie_b]
        assert (
            is_within_tolerance(size_a, len(a), 0.03)
            and is_within_tolerance(size_b, len(b), 0.03)
            and is_within_tolerance(union_size, len(a | b), 0.03)
        )
        assert intersection_size >= 0 and abs(intersection_size - len(a & b)) <= max(
            2, 0.05 * len(a | b)
        )


def test_quantile_rank_error_is_within_half_a_percent(data):
    events_df, rows = data
    watch_times = [
        (day, seconds)
        for day, _, _, event_type, seconds in rows
        if event_type == FINISHED and seconds is not None
    ]
    actual = collect_normalized_rows(estimates.approx_watch_time_quantiles(events_df))
    assert [row[0] for row in actual] == sorted({day for day, _ in watch_times})
    for day, count, *quantiles in actual:
        values = sorted(
            seconds for event_date, seconds in watch_times if event_date == day
        )
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                value
                in values[
                    max(0, math.floor((probability - 0.005) * count) - 1) : math.ceil(
                        (probability + 0.005) * count
                    )
                ]
            )


def test_detects_heavy_hitters_and_excludes_infrequent_users(data):
    events_df, rows = data
    event_counts = Counter(row[1] for row in rows)
    actual = collect_normalized_rows(estimates.approx_heavy_users(events_df))
    assert (
        {row[0] for row in actual}
        >= {user for user, count in event_counts.items() if count > 0.005 * len(rows)}
        >= {""}
    )
    for user, estimate, total in actual:
        assert total == len(rows)
        assert event_counts[user] >= 0.004 * total
        assert abs(estimate - event_counts[user]) <= 0.001 * total
