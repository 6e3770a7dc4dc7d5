"""Rollup storage: tables of mergeable aggregation states, partitioned by date."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from matinee.functions.measures import sum_columns
from matinee.operators import calendar, retention, rollups
from matinee.operators.metrics import Dates
from matinee.operators.retention import AUDIENCE_COUNTS, RETENTION_DAYS
from matinee.operators.rollups import DAILY_ROLLUPS, EVENT_COUNTS, MOVIE_VIEWS, Rollup
from matinee.operators.skew import bloom_prefilter
from matinee.runtime import cached, checkpoint, materialize, run_concurrently
from matinee.sources.layouts import clustered_layout, file_per_value_layout
from matinee.sources.table import Batch, Table

_RETENTION_DAY_OFFSETS = (0, *RETENTION_DAYS)


class RollupStore:
    """Stores each of the given rollups in its own table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rollup_specs: Sequence[Rollup] = DAILY_ROLLUPS,
    ):
        self._spark = spark
        self._tables = {
            rollup: Table(
                spark,
                f"{path}/{rollup.name}",
                rollup.schema,
                partition_by="event_date",
                layout=(
                    clustered_layout("event_date", *rollup.keys)
                    if rollup.is_large
                    else file_per_value_layout("event_date")
                ),
                merge=rollup.merge,
            )
            for rollup in rollup_specs
        }

    @property
    def tables(self) -> list[Table]:
        """The underlying tables, exposed for maintenance."""
        return list(self._tables.values())

    def add(self, events: DataFrame, batch: Batch, block: Column | None = None) -> None:
        """Write the partial aggregates of ``events``, one set per ``block``, without reading earlier events."""

        def write_partials(rollup: Rollup) -> None:
            self._tables[rollup].write(
                rollup.partial(events, block), batch, merged=block is None
            )

        run_concurrently(
            self._spark, *(partial(write_partials, rollup) for rollup in self._tables)
        )

    def replace(self, read_states: rollups.StateReader, dates: Sequence[date]) -> None:
        """Overwrite the partitions for ``dates`` with the matching states from ``read_states``."""
        date_filter = calendar.is_in_dates("event_date", dates)

        def overwrite_partitions(rollup: Rollup) -> None:
            self._tables[rollup].write(
                read_states(rollup).filter(date_filter), replacing=dates
            )

        run_concurrently(
            self._spark,
            *(partial(overwrite_partitions, rollup) for rollup in self._tables),
        )

    def compact(self) -> None:
        """Merge the partial aggregates into one state per key. Query results are unchanged."""
        run_concurrently(self._spark, *(table.compact for table in self.tables))

    def partials(self, rollup: Rollup, dates: Dates = None) -> DataFrame:
        """Read a rollup's partial aggregates without merging them."""
        return self._tables[rollup].read_unmerged(dates)

    def merged(self, rollup: Rollup, dates: Dates = None) -> DataFrame:
        """Read a rollup merged to one state per key."""
        return self._tables[rollup].read(dates)


class RecomputedFacts:
    """The contents of ``StoredFacts`` for ``dates``, computed once from the events. Implements ``DailyFacts``."""

    def __init__(self, events: DataFrame, dates: Dates = None):
        # Find the cohorts affected by starts on these dates, then all dates those cohorts depend on.
        cohort_dates = dates and calendar.shift_dates(
            dates, [-offset for offset in _RETENTION_DAY_OFFSETS]
        )
        retention_dates = dates and calendar.shift_dates(
            cohort_dates, _RETENTION_DAY_OFFSETS
        )
        target_events, retention_events = (
            events if days is None else calendar.filter_by_dates(events, days)
            for days in (dates, retention_dates)
        )
        results = [
            _deduplicate_user_days(retention.user_days(retention_events)),
            *(rollup.partial(target_events) for rollup in DAILY_ROLLUPS),
        ]
        self._days, *states = run_concurrently(
            events.sparkSession, *(partial(materialize, df) for df in results)
        )
        self._states = dict(zip(DAILY_ROLLUPS, states, strict=True))
        self._audience = checkpoint(retention.daily_audience(self._days))

    def states(self, rollup: Rollup, dates: Dates = None) -> DataFrame:
        """Return a rollup with one state per key."""
        return _on(self._states[rollup], dates)

    def user_days(self, dates: Dates = None) -> DataFrame:
        """Return the active users for each date and whether they started a view."""
        return _on(self._days, dates)

    def totals(self, dates: Dates = None) -> DataFrame:
        return rollups.totals(partial(self.states, dates=dates))

    def movie_views(self, dates: Dates = None) -> DataFrame:
        return self.states(MOVIE_VIEWS, dates).select("event_date", "movie_id", "views")

    def audience(self, dates: Dates = None) -> DataFrame:
        return _on(self._audience, dates)


class StoredFacts:
    """Incrementally maintained ``GrowingFacts``, so metrics can be computed without scanning events or users.

    Stores exact audience counts alongside the four rollups. Distinct user counts are not additive, so it tracks
    the active users for each date and stores each batch's increments to the counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.rollups = RollupStore(spark, path)
        self._user_days = Table(
            spark,
            f"{path}/user_days",
            "event_date date, user_id string, started boolean",
            partition_by="event_date",
            layout=clustered_layout("event_date", "user_id"),
            merge=_deduplicate_user_days,
        )
        self._audience = Table(
            spark,
            f"{path}/audience",
            ", ".join(
                ["event_date date", *(f"{name} long" for name in AUDIENCE_COUNTS)]
            ),
            merge=lambda increments: increments.groupBy("event_date").agg(
                *sum_columns(*AUDIENCE_COUNTS)
            ),
        )

    @property
    def tables(self) -> list[Table]:
        """The underlying tables, exposed for maintenance."""
        return [*self.rollups.tables, self._user_days, self._audience]

    def add(
        self, events: DataFrame, batch: Batch, prior_user_days: DataFrame | None = None
    ) -> None:
        """Add a batch of events. A partially failed batch must be retried before the next one is added.

        Streaming callers pass ``prior_user_days``, their state for these users from earlier batches. Stored user
        days are then read only for dates that another writer has written to.
        """
        with cached(_deduplicate_user_days(retention.user_days(events))) as user_days:
            _, dates = run_concurrently(
                self._spark,
                lambda: self.rollups.add(events, batch),
                lambda: self._add_gains(user_days, batch, prior_user_days),
            )
            # Write user days last: once stored, a retry finds no increments, and their metadata marks the batch complete.
            self._user_days.write(
                user_days,
                batch,
                notes=self._noted(
                    dates, None if prior_user_days is None else batch.writer
                ),
            )

    def rebuild(self, recomputed: RecomputedFacts, dates: Sequence[date]) -> None:
        """Replace any stored facts for ``dates`` with the ``recomputed`` ones."""
        reversals = self.audience(dates).withColumns(
            {name: -col(name) for name in AUDIENCE_COUNTS}
        )
        run_concurrently(
            self._spark,
            lambda: self.rollups.replace(recomputed.states, dates),
            lambda: self._audience.write(
                reversals.unionByName(recomputed.audience(dates)), merged=False
            ),
        )
        self._user_days.write(
            recomputed.user_days(dates),
            replacing=dates,
            notes=self._noted(dates, writer=None),
        )

    def revisions(self, since: date = date.min) -> dict[str, str]:
        """Return each date's last completed update time, if on or after ``since``. Reads only metadata."""
        revised_at = self._user_days.notes.get("revised_at", {})
        return {
            day: timestamp
            for day, timestamp in revised_at.items()
            if timestamp >= since.isoformat()
        }

    def processed(self) -> DataFrame:
        """Return the event count for each date."""
        return (
            self.rollups.partials(EVENT_COUNTS)
            .groupBy("event_date")
            .agg(F.sum("event_count").alias("processed"))
        )

    def user_days(self, dates: Dates = None) -> DataFrame:
        """Return the active users for each date and whether they started a view. May contain duplicates."""
        return self._user_days.read_unmerged(dates)

    def totals(self, dates: Dates = None) -> DataFrame:
        return rollups.totals(partial(self.rollups.partials, dates=dates))

    def movie_views(self, dates: Dates = None) -> DataFrame:
        return self.rollups.merged(MOVIE_VIEWS, dates).select(
            "event_date", "movie_id", "views"
        )

    def audience(self, dates: Dates = None) -> DataFrame:
        return _on(self._audience.read().filter("dau > 0"), dates)

    def _add_gains(
        self, days: DataFrame, batch: Batch, prior_user_days: DataFrame | None
    ) -> list[date]:
        """Write the audience count increments for the user days in ``days`` and return their distinct dates."""
        dates = calendar.collect_distinct_dates(days)
        retention_dates = calendar.shift_dates(
            dates, (*_RETENTION_DAY_OFFSETS, *(-offset for offset in RETENTION_DAYS))
        )
        dates_to_read = set(map(str, retention_dates)).intersection(
            self._user_days.partitions()
        )
        known_user_days = days.limit(0)
        if prior_user_days is not None:
            sole_writers = self._user_days.notes.get("sole_writers", {})
            dates_in_state = {
                day for day in dates_to_read if sole_writers.get(day) == batch.writer
            }
            known_user_days, dates_to_read = (
                _on(prior_user_days, list(map(date.fromisoformat, dates_in_state))),
                dates_to_read - dates_in_state,
            )
        if dates_to_read:
            known_user_days = known_user_days.unionByName(
                bloom_prefilter(self.user_days(dates_to_read), days, ["user_id"])
            )
        self._audience.write(
            retention.audience_increments(days, known_user_days), batch
        )
        return dates

    def _noted(self, dates: Iterable[date], writer: str | None) -> dict:
        """Build the table metadata for a write: each date's update time and the stream, if any, that is its sole writer."""
        notes = self._user_days.notes
        stored_dates = self._user_days.partitions()
        revised_at, sole_writers = (
            dict(notes.get(name, {})) for name in ("revised_at", "sole_writers")
        )
        for day in map(str, dates):
            revised_at[day] = datetime.now(UTC).isoformat()
            sole_writers[day] = (
                writer
                if day not in stored_dates or sole_writers.get(day) == writer
                else None
            )
        return {"revised_at": revised_at, "sole_writers": sole_writers}


def _on(df: DataFrame, dates: Dates) -> DataFrame:
    return df if dates is None else df.filter(calendar.is_in_dates("event_date", dates))


def _deduplicate_user_days(days: DataFrame) -> DataFrame:
    return days.groupBy("event_date", "user_id").agg(
        bool_or("started").alias("started")
    )
