"""Daily rollups stored as mergeable partial aggregates.

Events can be split into any blocks and merged in any order, with the same result as a single-pass aggregation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from matinee.functions import measures, sketches
from matinee.functions.measures import is_event_type, total
from matinee.operators import metrics
from matinee.schemas import FINISHED, STARTED


@dataclass(frozen=True)
class AggregateState:
    """A stored aggregate column: ``fold`` aggregates events into a state, and ``merge`` combines partial states."""

    name: str
    sql_type: str
    fold: Callable[[], Column]
    merge: Callable[[str], Column] = F.sum


@dataclass(frozen=True)
class Rollup:
    """Aggregate states grouped by ``event_date`` and string ``keys``, over the events matching the ``covers`` filter.

    Each row also has ``block``, the latest ingestion period it includes, and ``state_count``, the number of
    partial states merged into it. ``is_large`` marks rollups whose key cardinality per date grows with the data.
    """

    name: str
    keys: tuple[str, ...]
    states: tuple[AggregateState, ...]
    covers: Callable[[], Column] = lambda: lit(True)
    is_large: bool = False

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        key_fields = (f"{key} string" for key in self.keys)
        state_fields = (f"{state.name} {state.sql_type}" for state in self.states)
        return ", ".join(
            [
                "event_date date",
                *key_fields,
                "block timestamp",
                "state_count long",
                *state_fields,
            ]
        )

    def partial(self, events: DataFrame, block: Column | None = None) -> DataFrame:
        """Aggregate ``events`` into one partial state per key and ``block``, which defaults to the current time."""
        block = current_timestamp() if block is None else block
        return (
            events.filter(self.covers())
            .groupBy("event_date", *self.keys, block.alias("block"))
            .agg(
                lit(1).cast("long").alias("state_count"),
                *(s.fold().alias(s.name) for s in self.states),
            )
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial states into one state per key. The result can be merged again."""
        return partials.groupBy("event_date", *self.keys).agg(
            F.max("block").alias("block"),
            F.sum("state_count").alias("state_count"),
            *(state.merge(state.name).alias(state.name) for state in self.states),
        )


def _row_count_state(name: str) -> AggregateState:
    return AggregateState(name, "long", lambda: F.count("*"))


USERS = Rollup(
    "users",
    (),
    (AggregateState("user_sketch", "binary", sketches.user_counter, hll_union_agg),),
)
WATCH_TIME = Rollup(
    "watch_time",
    (),
    (
        AggregateState("watch_sum", "long", lambda: F.sum("progress_seconds")),
        _row_count_state("watch_count"),
    ),
    covers=measures.has_watch_time,
)
MOVIE_VIEWS = Rollup(
    "movie_views",
    ("movie_id",),
    (_row_count_state("views"),),
    covers=lambda: is_event_type(STARTED),
    is_large=True,
)
EVENT_COUNTS = Rollup(
    "event_counts", ("event_type",), (_row_count_state("event_count"),)
)
DAILY_ROLLUPS = (USERS, WATCH_TIME, MOVIE_VIEWS, EVENT_COUNTS)

StateReader = Callable[[Rollup], DataFrame]


def totals(
    read_states: StateReader, keys: Sequence[str] = ("event_date",)
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` per group from partial or merged event-count and watch-time states."""
    count = col("event_count")
    return (
        read_states(EVENT_COUNTS)
        .unionByName(read_states(WATCH_TIME), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            total(count).alias("processed"),
            total(when(is_event_type(STARTED), count)).alias("starts"),
            total(when(is_event_type(FINISHED), count)).alias("finishes"),
            *measures.sum_columns("watch_sum", "watch_count"),
        )
    )


def period_metrics(read_states: StateReader) -> DataFrame:
    """Compute daily, weekly and monthly metrics from partial or merged states of the four daily rollups."""
    keys = ["grain", "period_start"]
    periods = expr(
        "stack(3, 'day', event_date, 'week', trunc(event_date, 'week'), 'month', trunc(event_date, 'month'))"
    )

    def read_by_period(rollup: Rollup) -> DataFrame:
        return read_states(rollup).select("*", periods.alias(*keys))

    views = (
        read_by_period(MOVIE_VIEWS)
        .groupBy(*keys, "movie_id")
        .agg(*measures.sum_columns("views"))
    )
    user_estimate = hll_sketch_estimate(hll_union_agg("user_sketch"))
    users = (
        read_by_period(USERS).groupBy(*keys).agg(user_estimate.alias("active_users"))
    )
    return metrics.summarize(keys, totals(read_by_period, keys), views, users).select(
        *keys,
        "processed",
        "active_users",
        measures.avg_watch_time(),
        measures.view_conversion(),
        "top_movies",
    )


def describe_states(read_states: StateReader) -> DataFrame:
    """Union the states of the four daily rollups into a human-readable table with one row per state."""
    display_exprs = {
        USERS: ("''", "NULL", "NULL", "hll_sketch_estimate(user_sketch)"),
        WATCH_TIME: ("''", "watch_count", "watch_sum", "NULL"),
        MOVIE_VIEWS: ("movie_id", "views", "NULL", "NULL"),
        EVENT_COUNTS: ("event_type", "event_count", "NULL", "NULL"),
    }
    rollup_dfs = (
        read_states(rollup).selectExpr(
            f"'{rollup.name}' AS rollup_name",
            "event_date",
            f"{key_expr} AS group_key",
            "state_count",
            f"CAST({count_expr} AS long) AS row_count",
            f"CAST({progress_expr} AS long) AS progress_sum",
            f"CAST({users_expr} AS long) AS users_estimate",
        )
        for rollup, (
            key_expr,
            count_expr,
            progress_expr,
            users_expr,
        ) in display_exprs.items()
    )
    return reduce(DataFrame.unionByName, rollup_dfs)
