"""Reconcile the rollups with the event store, for example after a failed batch was abandoned."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, hll_sketch_estimate, hll_union, lit

from matinee.jobs import aggregation
from matinee.operators import calendar, retention
from matinee.operators.metrics import Dates
from matinee.operators.rollups import EVENT_COUNTS, MOVIE_VIEWS, USERS, WATCH_TIME
from matinee.sources.rollup_store import RecomputedFacts, StoredFacts
from matinee.sources.warehouse import Warehouse


def find_mismatched_dates(
    expected: RecomputedFacts, stored: StoredFacts, dates: Dates = None
) -> list[date]:
    """Return the dates on which any stored aggregate state or count differs from ``expected``."""
    audience_columns = ["event_date", "dau", "cohort_size"]
    comparison_pairs = [
        (expected.audience(dates), stored.audience(dates)),
        (
            expected.audience(dates).select(audience_columns),
            retention.daily_audience(stored.user_days(dates)).select(audience_columns),
        ),
    ]
    for rollup in (WATCH_TIME, MOVIE_VIEWS, EVENT_COUNTS):
        rollup_dfs = expected.states(rollup, dates), stored.rollups.merged(
            rollup, dates
        )
        comparison_pairs.append([df.drop("block", "state_count") for df in rollup_dfs])
    mismatch_dfs = [
        expected_df.unionByName(stored_df)
        .groupBy(*expected_df.columns)
        .count()
        .filter("count = 1")
        for expected_df, stored_df in comparison_pairs
    ]

    sketches_df = expected.states(USERS, dates).selectExpr(
        "event_date", "user_sketch AS true_sketch"
    )
    sketches_df = sketches_df.join(
        stored.rollups.merged(USERS, dates), "event_date", "full"
    )
    mismatch_dfs.append(
        sketches_df.filter(~_sketches_match("true_sketch", "user_sketch"))
    )
    return calendar.collect_distinct_dates(
        reduce(DataFrame.union, (df.select("event_date") for df in mismatch_dfs))
    )


def _sketches_match(left: str, right: str) -> Column:
    """Return whether both sketches are non-null and each has the same estimate as their union.

    A sketch's bytes and direct estimate depend on input order. The estimate of a union does not, so each sketch
    is unioned with itself before comparing.
    """
    union_estimate, *estimates = (
        hll_sketch_estimate(hll_union(*pair))
        for pair in ((left, right), [left] * 2, [right] * 2)
    )
    return coalesce(
        (estimates[0] == union_estimate) & (estimates[1] == union_estimate), lit(False)
    )


def repair(warehouse: Warehouse, dates: Dates = None) -> aggregation.RunSummary:
    """Check ``dates`` (default: all) and rebuild the rollups and metrics for those with mismatches."""
    expected = RecomputedFacts(warehouse.events.read(), dates)
    mismatched_dates = find_mismatched_dates(expected, warehouse.facts, dates)
    # Write the metrics first, from the recomputed facts, so a retry after a partial run still detects the mismatches.
    summary = aggregation.refresh_dates(
        expected, warehouse.metrics.write, mismatched_dates
    )
    if mismatched_dates:
        warehouse.facts.rebuild(expected, mismatched_dates)
    return summary
