"""Partitioning and sorting strategies for output files that avoid sending a skewed date or user to one task."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

Layout = Callable[[DataFrame], DataFrame]

# Even a small write creates one file per date, so a few parallel tasks are faster than one.
_SMALL_WRITE_TASKS = 8


def balanced_layout(df: DataFrame) -> DataFrame:
    """Rebalance rows into unsorted files of roughly equal size."""
    return df.hint("rebalance")


def file_per_value_layout(column: str) -> Layout:
    """Return a layout with one file per value of ``column``. Use only for tables with few rows per value."""
    return lambda df: df.repartition(_SMALL_WRITE_TASKS, column)


def clustered_layout(column: str, *sort_columns: str) -> Layout:
    """Return a layout of sorted, similarly sized files clustered by ``column``; skewed values span many files.

    File ranges overlap, but unlike ``range_sorted_layout`` this evaluates the input only once.
    """
    return lambda df: df.hint("rebalance", column).sortWithinPartitions(
        column, *sort_columns
    )


def range_sorted_layout(*columns: str) -> Layout:
    """Return a layout that range-partitions and sorts by ``columns``.

    Spark samples the input first and coalesces small partitions.
    """
    # The input partition ID is the last part of the range key so that rows with equal keys can still be split.
    return lambda df: df.repartitionByRange(
        *columns, spark_partition_id()
    ).sortWithinPartitions(*columns)
