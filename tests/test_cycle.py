"""Tests for the periodic pipeline cycle, from queued events to served metrics."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matinee import schemas
from matinee.cli import main
from tests.support import (
    make_request_element,
    failing_write,
    collect_normalized_rows,
    to_arrow,
)


def make_queued_events(*timestamps):
    return [
        {"event_id": "e", "time_text": timestamp} | make_request_element()
        for timestamp in timestamps
    ]


@pytest.fixture
def cycle(spark, warehouse, tmp_path, capsys):
    """Provide a function that enqueues events at the given timestamps and runs one cycle.

    The function returns the processed event count for each refreshed date.
    """
    queue_dir = tmp_path / "queue"
    queue_dir.mkdir()

    def run_cycle(*timestamps):
        if timestamps:
            file_name = f"{len(list(queue_dir.iterdir()))}.parquet"
            pq.write_table(
                to_arrow(make_queued_events(*timestamps), schemas.QUEUED_EVENT),
                queue_dir / file_name,
            )
        main(["cycle", str(queue_dir), "--once", "--warehouse", warehouse.root], spark)
        return {
            day["date"]: day["processed"]
            for day in json.loads(capsys.readouterr().out)["dates"]
        }

    return run_cycle


def test_cycle_counts_events_exactly_once_after_failure_at_each_stage(cycle, warehouse):
    with failing_write("warehouse/events"):
        cycle("2025-03-01T10:00:00Z", "2025-03-01T10:00:00Z", "yesterday")
    for table in ("rollups/users", "user_days", "/metrics"):
        with failing_write(table):
            cycle()
    assert cycle("2025-03-02T10:00:00Z") == {"2025-03-01": 2, "2025-03-02": 1}
    assert collect_normalized_rows(warehouse.dashboard()) == [
        (date(2025, 3, 1), 2, 1, 0.0, 0.0, "m:2", 1.0, 0.0),
        (date(2025, 3, 2), 1, 1, 0.0, 0.0, "m:1", 0.0, 0.0),
    ]
    assert collect_normalized_rows(
        warehouse.rejected_events.read().select("time_text")
    ) == [("yesterday",)]
