"""Ordered window operations that stay parallel under key skew.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here a hot key is split into slices at sampled
boundary rows, and each slice is its own window partition. A slice ends with its boundary row, so the next slice
gets its preceding row without a join. Running aggregates include earlier slices through a small broadcast join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from matinee.functions.measures import is_event_type
from matinee.operators.skew import HotKeys
from matinee.runtime import parallelism

_COPIES_PER_CHUNK = 50_000


class Timelines:
    """Skew-aware windows over each key's rows, sorted by ``order`` ascending with nulls first.

    ``rows`` holds the input with four extra columns: ``is_first``; ``previous``, a struct of the preceding row's
    ``order`` columns, all null for a key's first row; ``copies``, the number of identical input rows the row
    represents; and ``slice``, an index that increases in sort order. ``window`` orders the rows within a slice.

    The input is counted and sampled first unless ``hot_keys`` is provided.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        self._hot = HotKeys(rows, keys, order) if hot_keys is None else hot_keys
        self.window = Window.partitionBy(*keys, "slice").orderBy(*order)

        if self._hot.has_hot_copies:
            rows = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
        else:
            rows = rows.withColumn("copies", lit(1).cast("long"))
        rows = rows.withColumn("slice", lit(0))
        is_first = lag("copies").over(self.window).isNull()
        previous = {name: lag(name).over(self.window) for name in order}
        if self._hot:
            rows = self._with_slice(rows)
            boundary = get(self._hot.cuts(), "_cut_before")
            previous = {
                name: when(is_first, boundary[name]).otherwise(lagged)
                for name, lagged in previous.items()
            }
            is_first &= isnull("_cut_before")
        fields = (value.alias(name) for name, value in previous.items())
        self.rows = rows.withColumns(
            {"is_first": is_first, "previous": struct(*fields)}
        ).drop("_cut_before")

    def is_repeat(self) -> Column:
        """Return a predicate that is true when a row duplicates the previous row's key and order columns."""
        return expr(
            " AND ".join(
                [
                    "NOT is_first",
                    *(f"{name} <=> previous.{name}" for name in self._order),
                ]
            )
        )

    def distinct(self) -> DataFrame:
        """Return ``rows`` deduplicated on the key and order columns."""
        return self.rows.filter(~self.is_repeat())

    def running(
        self,
        output_col: str,
        value: Column,
        agg_func: Callable[[Column], Column] = F.sum,
    ) -> DataFrame:
        """Return ``rows`` with the running sum, minimum or maximum of ``value`` per key in ``output_col``."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        within_slice_df = self.rows.withColumn(
            output_col, agg_func(value).over(running_window)
        )
        if not self._hot:
            return within_slice_df

        preceding_window = (
            Window.partitionBy(*self._keys)
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_key = struct(*self._keys, "slice")
        # Safe to broadcast: there is one row per slice of a hot key, and the number of slices is capped.
        prefix_agg_df = (
            self.rows.filter(self._hot.is_hot())
            .groupBy(*self._keys, "slice")
            .agg(agg_func(value).alias("_part"))
            .select(
                slice_key.alias("_place"),
                agg_func(col("_part")).over(preceding_window).alias("_carried"),
            )
        )
        return (
            within_slice_df.join(
                broadcast(prefix_agg_df), slice_key == col("_place"), "left"
            )
            .withColumn(
                output_col, _combine_pair(agg_func, col(output_col), col("_carried"))
            )
            .drop("_place", "_carried")
        )

    def numbered(self) -> DataFrame:
        """Return every input row with ``previous`` and ``step``, its 1-based row number within the key."""
        numbered_df = self.running("step", col("copies"))
        if self._hot.has_hot_copies:
            numbered_df = self._unfold_copies(numbered_df)
        return numbered_df.drop("is_first", "copies", "slice")

    def _unfold_copies(self, numbered_df: DataFrame) -> DataFrame:
        """Explode each row into ``copies`` rows, distributing large groups across tasks in chunks."""
        chunk_starts = sequence(
            lit(1).cast("long"), "copies", lit(_COPIES_PER_CHUNK).cast("long")
        )
        chunk_end = least(col("_chunk") + _COPIES_PER_CHUNK - 1, "copies")
        previous = when(col("_copy") > 1, struct(*self._order)).otherwise(
            col("previous")
        )
        return (
            numbered_df.withColumn("_chunk", explode(chunk_starts))
            .repartition(
                parallelism(numbered_df.sparkSession), *self._keys, "step", "_chunk"
            )
            .withColumn("_copy", explode(sequence("_chunk", chunk_end)))
            .withColumns(
                {
                    "step": col("step") - col("copies") + col("_copy"),
                    "previous": previous,
                }
            )
            .drop("_chunk", "_copy")
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Set ``slice`` to the number of boundaries before a hot row, and ``_cut_before`` to the last one in its key.

        The binary search is unrolled into one projection per step so that Spark generates code for it; a loop
        over an array would be interpreted.
        """
        boundaries = self._hot.cuts()
        sort_key = struct(*self._keys, *self._order)
        slice_index = col("slice")
        rows = rows.withColumn("_is_hot", self._hot.is_hot())
        for bit in reversed(range(self._hot.cut_count.bit_length())):
            is_after_boundary = col("_is_hot") & (
                get(boundaries, slice_index + (2**bit - 1)) < sort_key
            )
            rows = rows.withColumn(
                "slice", slice_index + when(is_after_boundary, 2**bit).otherwise(0)
            )
        boundary_key = struct(
            *(get(boundaries, slice_index - 1)[name].alias(name) for name in self._keys)
        )
        is_same_key = (slice_index > 0) & (boundary_key == struct(*self._keys))
        return rows.withColumn("_cut_before", when(is_same_key, slice_index - 1)).drop(
            "_is_hot"
        )


def _combine_pair(
    agg_func: Callable[[Column], Column], left: Column, right: Column
) -> Column:
    if agg_func is F.sum:
        return coalesce(left + right, left, right)
    return {F.min: least, F.max: greatest}[agg_func](left, right)


def with_next_match(
    events_df: DataFrame,
    probe_type: str,
    match_type: str,
    keys: Sequence[str],
    within_seconds: int,
) -> DataFrame:
    """As-of join each distinct ``probe_type`` event to the time of the next ``match_type`` event with the same key.

    ``match_time`` is null unless a match occurs in the same second or up to ``within_seconds`` later. Both types
    are read in one scan and windowed together in descending time order, which avoids a pairwise join.
    """
    output_cols = [name for name in events_df.columns if name != "event_type"]
    payload_cols = [name for name in output_cols if name not in (*keys, "event_time")]
    is_probe = col("_is_probe")
    age = col("_age")
    match_age = col("_match_age")
    combined_df = events_df.filter(is_event_type(probe_type, match_type)).select(
        *keys,
        (-unix_seconds("event_time")).alias("_age"),
        is_event_type(probe_type).alias("_is_probe"),
        *(
            when(is_event_type(probe_type), col(name)).alias(name)
            for name in payload_cols
        ),
    )
    timelines = Timelines(combined_df, keys, ["_age", "_is_probe", *payload_cols])
    match_time = when(age - match_age <= within_seconds, timestamp_seconds(-match_age))
    return (
        timelines.running("_match_age", when(~is_probe, age), F.max)
        .filter(is_probe & ~timelines.is_repeat())
        .withColumn("event_time", timestamp_seconds(-age))
        .select(*output_cols, match_time.alias("match_time"))
    )
