"""Test helpers for building inputs, comparing results and injecting failures."""

import json
import math
import shutil
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee import schemas
from matinee.sources.files import HadoopDirectory
from matinee.sources.inputs import with_event_date

TABLE_SCHEMAS = {
    "movie_events": schemas.INGESTED_EVENT,
    "event_requests": schemas.REQUEST,
    "event_messages": schemas.MESSAGE,
    "queued_events": schemas.QUEUED_EVENT,
    "publish_receipts": schemas.RECEIPT,
    "stored_metrics": schemas.METRIC,
    "metric_writes": schemas.METRIC_WRITE,
}

ABSENT = object()


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_event(
    user_id: str, time: str | datetime, event_type: str = schemas.STARTED, **others
) -> dict:
    """Build a stored event, using defaults for unspecified fields."""
    time = parse_utc(time) if isinstance(time, str) else time
    defaults = {
        "event_id": f"{user_id}@{time}",
        "movie_id": "m",
        "device_type": "TV",
        "session_id": "s",
    }
    return (
        defaults
        | {
            "user_id": user_id,
            "event_time": time,
            "ingested_at": time,
            "event_type": event_type,
        }
        | others
    )


def make_request_element(**overrides) -> dict:
    """Build a request element from valid defaults and overrides, omitting fields set to ``ABSENT``."""
    defaults = {
        "user_id": "u",
        "movie_id": "m",
        "event_type": schemas.STARTED,
        "device_type": "TV",
        "session_id": "s",
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def make_message_value(**overrides) -> str:
    """Build a JSON message value from valid defaults and overrides, omitting fields set to ``ABSENT``."""
    return json.dumps(
        make_request_element(
            **{"event_id": "e", "timestamp": "2025-03-01T10:00:00Z"} | overrides
        )
    )


def to_arrow(rows: Sequence[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def make_events_df(spark: SparkSession, events: Sequence[dict]) -> DataFrame:
    return with_event_date(make_df(spark, events, schemas.INGESTED_EVENT))


def write_tables(data_dir: Path, tables: dict[str, Sequence]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_normalized_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [(value is not None, _normalize_value(value)) for value in row],
    )


def _normalize_value(value: object) -> object:
    return float(f"{value:.9g}") if isinstance(value, float) else value


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: pa.Table,
    tolerances: dict[str, float] | None = None,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    ``tolerances`` maps approximate columns to a relative tolerance. These columns may always differ by up to 1.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_normalized_rows(actual), collect_normalized_rows(expected), strict=True
    ):
        for name, actual_value, expected_value in zip(
            actual.column_names, actual_row, expected_row, strict=True
        ):
            if actual_value is None or expected_value is None:
                assert actual_value is expected_value, (name, actual_row, expected_row)
            elif name in (tolerances or {}):
                assert abs(actual_value - expected_value) <= max(
                    1, tolerances[name] * expected_value
                ), (name, actual_row, expected_row)
            elif isinstance(expected_value, float):
                assert math.isclose(actual_value, expected_value, rel_tol=1e-12), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert actual_value == expected_value, (name, actual_row, expected_row)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including scan details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def failing_write(table: str) -> Iterator[None]:
    """Fail the commit of staged files to any path ending in ``table``, and assert that the block raises."""
    original_move = HadoopDirectory.move

    def move_or_fail(directory: HadoopDirectory, name: str, new_name: str) -> None:
        if directory.path.endswith(table):
            raise OSError("injected failure")
        original_move(directory, name, new_name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="injected failure"
    ):
        patch.setattr(HadoopDirectory, "move", move_or_fail)
        yield
