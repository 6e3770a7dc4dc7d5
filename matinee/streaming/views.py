"""Live views: tables maintained incrementally from a stream of stored events.

Each batch either looks up only its own keys in Spark's state store or writes rows that merge with existing ones,
so its cost does not grow with the amount of historical data.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    hll_sketch_estimate,
    inline,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from matinee.functions import measures, sketches
from matinee.functions.measures import is_event_type
from matinee.functions.times import (
    HOUR,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from matinee.operators import calendar, messages, metrics, visits
from matinee.operators.timelines import with_next_match
from matinee.runtime import cached
from matinee.schemas import FINISHED, PLAYBACK_TYPES, STARTED, VIEWING_KEY
from matinee.sources.inputs import with_event_date
from matinee.sources.layouts import clustered_layout
from matinee.sources.table import Batch, latest_wins
from matinee.sources.warehouse import Warehouse
from matinee.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    TriggerInterval,
    start_foreach_batch,
    start_stateful_aggregation,
    upsert_updates,
)

_VIEWING_COLUMNS = "user_id string, session_id string, movie_id string"


class LiveView(ABC):
    """A materialized view in a warehouse. Results are independent of batch boundaries, arrival order and restarts."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self._checkpoint = warehouse.checkpoint(self.name)

    @abstractmethod
    def start(
        self,
        events: DataFrame,
        interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        """Start or resume the streaming query that maintains the view."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the view as of the last completed batch."""


class DailyTotals(LiveView):
    """Daily event counts, including the number of late events ingested on a later date."""

    name = "daily_totals"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._totals = warehouse.table(
            "views/daily_totals",
            "event_date date, processed long, starts long, finishes long, late_rows long, max_days_late int",
            merge=latest_wins("event_date"),
        )

    def start(
        self,
        events: DataFrame,
        interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        days_late = datediff(utc_date("ingested_at"), "event_date")
        totals = events.groupBy("event_date").agg(
            count("*").alias("processed"),
            count_if(is_event_type(STARTED)).alias("starts"),
            count_if(is_event_type(FINISHED)).alias("finishes"),
            count_if(days_late > 0).alias("late_rows"),
            greatest(F.max(days_late), lit(0)).alias("max_days_late"),
        )
        return upsert_updates(totals, self._totals, self._checkpoint, interval_seconds)

    def read(self) -> DataFrame:
        return self._totals.read()


class HourlyActiveUsers(LiveView):
    """Event counts and approximate distinct users per hour and device type."""

    name = "hourly_active_users"

    # At most 16 KB of state per hour and device, for a standard error of 0.8%.
    PRECISION = 14

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._hours = warehouse.table(
            "views/hourly_active_users",
            "hour_start timestamp, device_type string, event_count long, users_estimate long",
            merge=latest_wins("hour_start", "device_type"),
        )

    def start(
        self,
        events: DataFrame,
        interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        hourly_stats = events.groupBy(
            period_start("event_time", HOUR).alias("hour_start"), "device_type"
        ).agg(
            count("*").alias("event_count"),
            hll_sketch_estimate(sketches.user_counter(self.PRECISION)).alias(
                "users_estimate"
            ),
        )
        return upsert_updates(
            hourly_stats, self._hours, self._checkpoint, interval_seconds
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class TrendingMovies(LiveView):
    """The top ten movies by starts in one-hour windows that slide every 15 minutes.

    Starts are pre-aggregated into 15-minute buckets. Each batch re-ranks only the windows it affects.
    """

    name = "trending_movies"

    WINDOW_SECONDS = HOUR
    SLIDE_SECONDS = HOUR // 4

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._counts = warehouse.table(
            "views/quarter_hour_views",
            "event_date date, quarter timestamp, movie_id string, views long",
            partition_by="event_date",
            layout=clustered_layout("event_date", "quarter"),
            merge=lambda df: df.groupBy("event_date", "quarter", "movie_id").agg(
                *measures.sum_columns("views")
            ),
        )
        self._charts = warehouse.table(
            "views/trending_movies",
            "window_start timestamp, place int, movie_id string, views long",
            merge=latest_wins("window_start", "place"),
        )

    def start(
        self,
        events: DataFrame,
        interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        bucket_start = period_start("event_time", self.SLIDE_SECONDS).alias("quarter")
        starts = events.filter(is_event_type(STARTED)).select(
            "event_date", bucket_start, "movie_id"
        )
        return start_foreach_batch(
            starts, self._checkpoint, self._update, interval_seconds
        )

    def read(self) -> DataFrame:
        return self._charts.read()

    def _update(self, starts: DataFrame, batch: Batch) -> None:
        with cached(
            starts.groupBy(*starts.columns).agg(count("*").alias("views"))
        ) as batch_counts:
            dates_to_read = calendar.shift_dates(
                calendar.collect_distinct_dates(batch_counts), (-1, 0, 1)
            )
            self._counts.write(batch_counts, batch)
            # Small enough to broadcast: 96 windows per date.
            affected_windows = broadcast(
                self._in_windows(batch_counts).select("window_start").distinct()
            )
            views = (
                self._in_windows(self._counts.read_unmerged(dates_to_read))
                .join(affected_windows, "window_start", "left_semi")
                .groupBy("window_start", "movie_id")
                .agg(*measures.sum_columns("views"))
            )
            self._charts.write(metrics.top_movies(views, ["window_start"]), batch)

    def _in_windows(self, counts: DataFrame) -> DataFrame:
        window = F.window(
            "quarter", f"{self.WINDOW_SECONDS} seconds", f"{self.SLIDE_SECONDS} seconds"
        )
        return counts.withColumn("window_start", window["start"])


class UserVisits(LiveView):
    """Each user's events sessionized into visits. A late event can extend a visit or merge two visits.

    Visits are mergeable aggregates, so each batch writes visits for its own events and the table merges them.
    """

    name = "user_visits"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._visits = warehouse.table(
            "views/user_visits",
            "user_id string, first_time timestamp, last_time timestamp, event_count long, starts long",
            layout=clustered_layout("user_id", "first_time"),
            merge=visits.joined,
        )

    def start(
        self,
        events: DataFrame,
        interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        projected = events.select("user_id", "event_time", "event_type")
        return start_foreach_batch(
            projected, self._checkpoint, self._update, interval_seconds
        )

    def read(self) -> DataFrame:
        return self._visits.read()

    def _update(self, events: DataFrame, batch: Batch) -> None:
        self._visits.write(visits.joined(visits.visit_fragments(events)), batch)


class StartFinishMatches(LiveView):
    """Matches each start to the same viewing's first finish in the next six hours, regardless of arrival order.

    State is keyed by viewing and six-hour period, and holds the period's starts and their candidate finishes.
    Timestamps have one-second precision, which bounds the state size per key.
    """

    name = "start_finish_matches"

    PATIENCE_SECONDS = 6 * HOUR

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._starts = warehouse.table(
            "views/start_finish_matches",
            f"{_VIEWING_COLUMNS}, event_time timestamp, match_time timestamp, event_date date",
            partition_by="event_date",
            layout=clustered_layout("event_date", *VIEWING_KEY),
            merge=lambda df: df.groupBy("event_date", *VIEWING_KEY, "event_time").agg(
                F.min("match_time").alias("match_time")
            ),
        )

    def start(
        self,
        events: DataFrame,
        interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        # Other event types only advance the maximum event time, so their key columns are set to null.
        is_start_or_finish = is_event_type(STARTED, FINISHED)
        key_columns = (
            when(is_start_or_finish, col(name)).alias(name) for name in VIEWING_KEY
        )
        period = period_number("event_time", self.PATIENCE_SECONDS)
        periods = sequence(period - is_event_type(FINISHED).cast("int"), period)
        viewings = (
            events.select(
                *key_columns,
                "event_type",
                "event_time",
                explode(periods).alias("period"),
            )
            .groupBy(*VIEWING_KEY, "period")
            .agg(
                collect_set(
                    when(is_start_or_finish, struct("event_time", "event_type"))
                ).alias("events"),
                F.max(unix_seconds("event_time")).alias("clock"),
            )
        )
        return start_stateful_aggregation(
            viewings, self._checkpoint, self._update, interval_seconds
        )

    def read(self) -> DataFrame:
        elapsed_seconds = lit(self._starts.notes.get("clock")) - unix_seconds(
            "event_time"
        )
        outcome = (
            when(col("match_time").isNotNull(), "finished")
            .when(elapsed_seconds > self.PATIENCE_SECONDS, "abandoned")
            .otherwise("open")
        )
        return self._starts.read().select(
            *VIEWING_KEY,
            col("event_time").alias("start_time"),
            col("match_time").alias("finish_time"),
            outcome.alias("outcome"),
        )

    def _update(self, viewings: DataFrame, batch: Batch) -> None:
        max_event_time = viewings.agg(F.max("clock")).first()[0]
        if max_event_time is not None:
            viewing_events = viewings.select(*VIEWING_KEY, inline("events"))
            matches = with_event_date(
                with_next_match(
                    viewing_events,
                    STARTED,
                    FINISHED,
                    VIEWING_KEY,
                    self.PATIENCE_SECONDS,
                )
            )
            self._starts.write(
                matches,
                batch,
                notes={
                    "clock": max(
                        max_event_time, self._starts.notes.get("clock", max_event_time)
                    )
                },
            )


class ResumePositions(LiveView):
    """Each user's latest playback state per movie, for a continue-watching list."""

    name = "resume_positions"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._positions = warehouse.table(
            "views/resume_positions",
            "user_id string, movie_id string, latest struct<time: timestamp, rank: int>, "
            "position struct<time: timestamp, rank: int, seconds: int>",
            layout=clustered_layout("user_id", "movie_id"),
            merge=self._newest,
        )

    def start(
        self,
        events: DataFrame,
        interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        sort_key = struct(
            col("event_time").alias("time"), measures.playback_rank().alias("rank")
        )
        progress = col("progress_seconds")
        states = events.filter(is_event_type(*PLAYBACK_TYPES)).select(
            "user_id",
            "movie_id",
            sort_key.alias("latest"),
            when(progress >= 0, sort_key.withField("seconds", progress)).alias(
                "position"
            ),
        )
        return start_foreach_batch(
            states, self._checkpoint, self._update, interval_seconds
        )

    def read(self) -> DataFrame:
        last_type = get(lit(list(PLAYBACK_TYPES)), "latest.rank")
        return self._positions.read().select(
            "user_id",
            "movie_id",
            col("latest.time").alias("last_time"),
            last_type.alias("last_type"),
            col("position.seconds").alias("position_seconds"),
            (last_type != FINISHED).alias("resumable"),
        )

    def _update(self, states: DataFrame, batch: Batch) -> None:
        self._positions.write(self._newest(states), batch)

    @staticmethod
    def _newest(states: DataFrame) -> DataFrame:
        """Return the latest state per user and movie in event order, so late events never overwrite newer ones."""
        return states.groupBy("user_id", "movie_id").agg(
            F.max("latest").alias("latest"), F.max("position").alias("position")
        )


class LogHealth(LiveView):
    """Message counts, rejections by reason and maximum send delay per hour and log partition.

    Unlike the other views, it consumes raw messages, so a faulty player release is visible within one batch.
    """

    name = "log_health"

    _REASONS = (messages.NOT_OBJECT, messages.BAD_FIELD, messages.BAD_TIME)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        metric_columns = (
            "messages",
            *self._REASONS,
            "last_offset",
            "max_delay_seconds",
        )
        self._hours = warehouse.table(
            "views/log_health",
            ", ".join(
                [
                    "hour_start timestamp",
                    "log_partition int",
                    *(f"{name} long" for name in metric_columns),
                ]
            ),
            merge=latest_wins("hour_start", "log_partition"),
        )

    def start(
        self,
        log: DataFrame,
        interval_seconds: TriggerInterval = DEFAULT_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        hourly_stats = (
            messages.to_events(log)
            .groupBy(
                period_start("appended_at", HOUR).alias("hour_start"), "log_partition"
            )
            .agg(
                count("*").alias("messages"),
                *(
                    count_if(col("reason") == reason).alias(reason)
                    for reason in self._REASONS
                ),
                F.max("log_offset").alias("last_offset"),
                F.max(seconds_between("event_time", "appended_at")).alias(
                    "max_delay_seconds"
                ),
            )
        )
        return upsert_updates(
            hourly_stats, self._hours, self._checkpoint, interval_seconds
        )

    def read(self) -> DataFrame:
        return self._hours.read()


# Views that consume events rather than raw messages.
LIVE_VIEWS = {
    view.name: view
    for view in (
        DailyTotals,
        HourlyActiveUsers,
        TrendingMovies,
        UserVisits,
        StartFinishMatches,
        ResumePositions,
    )
}
