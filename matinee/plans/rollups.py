"""Queries that build rollups from stored events and compute results from the stored aggregate states only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_estimate

from matinee.functions.measures import format_top_movies
from matinee.functions.times import DAY, HOUR, period_start, utc_date
from matinee.jobs import aggregation, loading, repair
from matinee.operators import calendar, rollups
from matinee.operators.rollups import (
    DAILY_ROLLUPS,
    EVENT_COUNTS,
    MOVIE_VIEWS,
    USERS,
    WATCH_TIME,
    Rollup,
)
from matinee.runtime import run_concurrently, new_work_dir
from matinee.sources.inputs import movie_events, queued_events
from matinee.sources.rollup_store import RollupStore
from matinee.sources.table import Batch
from matinee.sources.warehouse import Warehouse


def _build_rollup_store(
    spark: SparkSession,
    data_dir: str,
    kept: Sequence[Rollup],
    block_seconds: int | None,
) -> RollupStore:
    """Build a store for the ``kept`` rollups, with one set of states per ``block_seconds`` ingestion window, if set."""
    store = RollupStore(spark, new_work_dir(spark, "rollups"), kept)
    block_start = period_start("ingested_at", block_seconds) if block_seconds else None
    store.add(movie_events(spark, data_dir), Batch("history"), block_start)
    return store


def _daily_blocks(spark: SparkSession, data_dir: str, rollup: Rollup) -> DataFrame:
    states = _build_rollup_store(spark, data_dir, [rollup], DAY).partials(rollup)
    state_columns = (state.name for state in rollup.states)
    return states.select(
        "event_date",
        *rollup.keys,
        utc_date("block").alias("block_date"),
        *state_columns
    )


def rollup_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch of users per event date and ingestion date, then merge the sketches to estimate DAU."""
    states = _build_rollup_store(spark, data_dir, [USERS], DAY).merged(USERS)
    return states.select(
        "event_date",
        "state_count",
        hll_sketch_estimate("user_sketch").alias("dau_estimate"),
    )


def rollup_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the watch time sum and count per event date and ingestion date."""
    return _daily_blocks(spark, data_dir, WATCH_TIME)


def rollup_movie_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each movie's view count per event date and ingestion date."""
    return _daily_blocks(spark, data_dir, MOVIE_VIEWS)


def rollup_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the count of each event type per event date and ingestion date."""
    return _daily_blocks(spark, data_dir, EVENT_COUNTS)


def rollup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four rollups per ingestion hour, compact them and return the compacted states."""
    store = _build_rollup_store(spark, data_dir, DAILY_ROLLUPS, HOUR)
    store.compact()
    return rollups.describe_states(store.partials).withColumnRenamed(
        "state_count", "states_before"
    )


def period_metrics_from_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four rollups and merge them into daily, weekly and monthly metrics."""
    store = _build_rollup_store(spark, data_dir, DAILY_ROLLUPS, None)
    return rollups.period_metrics(store.partials).withColumn(
        "top_movies", format_top_movies("top_movies")
    )


def rollup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a warehouse whose rollups cover only queued events, repair it and return its serving table."""
    warehouse = Warehouse.scratch(spark)
    queue_batch = Batch("queue")
    loading.append_queued(queued_events(spark, data_dir), warehouse, queue_batch)
    queued_dates = calendar.collect_distinct_dates(
        loading.update_rollups(warehouse, queue_batch)
    )
    run_concurrently(
        spark,
        lambda: aggregation.refresh_dates(
            warehouse.facts, warehouse.metrics.write, queued_dates
        ),
        lambda: warehouse.events.write(movie_events(spark, data_dir), Batch("history")),
    )
    repair.repair(warehouse)
    return warehouse.dashboard()
