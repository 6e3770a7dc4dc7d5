"""Erase user data from the event store and from the rollups and metrics derived from it."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from matinee.jobs import aggregation
from matinee.runtime import materialize
from matinee.sources.rollup_store import RecomputedFacts
from matinee.sources.warehouse import Warehouse

_CHECKPOINT_NAME = "corrected_rewrites"


def erase(users_df: DataFrame, warehouse: Warehouse) -> dict[date, int]:
    """Delete all events whose ``user_id`` is in ``users_df`` and return this run's deleted row count per date.

    The input can be any size; duplicate, unknown and null ids are ignored. Other dates are left untouched: their
    cohorts contain no erased users, so their retention is unaffected too. An interrupted run is completed by the next.
    The old files remain in retired folders. The log, the quarantine tables and the live views are not covered.
    """
    # Materialize for accurate size statistics: Spark broadcasts a small list, or shuffles a large one and splits
    # skewed partitions.
    user_ids_df = materialize(
        users_df.select(users_df["user_id"].cast("string")).distinct()
    )
    deleted_counts = dict(
        warehouse.events.read()
        .join(user_ids_df, "user_id", "semi")
        .groupBy("event_date")
        .count()
        .collect()
    )
    warehouse.events.transform(
        deleted_counts, lambda events: events.join(user_ids_df, "user_id", "anti")
    )
    _recompute_rewritten_dates(warehouse)
    return deleted_counts


def _recompute_rewritten_dates(warehouse: Warehouse) -> None:
    """Recompute the rollups and metrics for rewritten dates, since sketches do not support deletion.

    The final write checkpoints the dates as processed.
    """
    rewrites = warehouse.events.superseded
    checkpoint = warehouse.metrics.notes.get(_CHECKPOINT_NAME, {})
    if dates := sorted(
        date.fromisoformat(day) for day, _ in rewrites.items() - checkpoint.items()
    ):
        recomputed_facts = RecomputedFacts(warehouse.events.read(), dates)
        warehouse.facts.rebuild(recomputed_facts, dates)
        aggregation.recompute(
            recomputed_facts,
            partial(warehouse.metrics.write, notes={_CHECKPOINT_NAME: rewrites}),
            dates,
        )
