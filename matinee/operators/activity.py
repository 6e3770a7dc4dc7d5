"""Bitmask encoding of each user's active dates.

Cross-date queries, such as day-7 retention, usually need a self-join or a window partitioned by user.
A bitmask reduces them to a bit shift after one aggregation with a map-side combine, so even a user
with a third of all events contributes only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

_MASK_BITS = 63
MAX_LOOKAHEAD_DAYS = _MASK_BITS - 1


def days_per_block(lookahead: int) -> int:
    """Return the number of dates per block after reserving mask bits for ``lookahead`` days."""
    if not 0 <= lookahead <= MAX_LOOKAHEAD_DAYS:
        raise ValueError(
            f"A mask reaches 0 to {MAX_LOOKAHEAD_DAYS} days ahead, not {lookahead}."
        )
    return _MASK_BITS - lookahead


def block_start(day: Column, lookahead: int) -> Column:
    """Return the ``first_day`` of the block containing ``day``. Both are in days since the epoch."""
    return day - pmod(day, lit(days_per_block(lookahead)))


def build_activity_masks(
    user_days: DataFrame, lookahead: int, **flags: Column
) -> DataFrame:
    """Return one row per ``user_id`` and date block, with a bitmask for each of ``flags``.

    Bit ``i`` is set if the flag is true for any row on date ``first_day + i`` (days since the epoch).
    Each mask covers its block and the following ``lookahead`` days.
    """
    day = unix_date("event_date")
    blocks = sequence(
        block_start(day - lookahead, lookahead),
        block_start(day, lookahead),
        lit(days_per_block(lookahead)),
    )
    bit = expr("shiftleft(1L, unix_date(event_date) - first_day)")
    return (
        user_days.withColumn("first_day", explode(blocks))
        .groupBy("user_id", "first_day")
        .agg(
            *(
                bit_or(when(flag, bit).otherwise(0)).alias(name)
                for name, flag in flags.items()
            )
        )
    )


def build_lookahead_masks(
    user_days: DataFrame, lookahead: int, **flags: Column
) -> DataFrame:
    """Return one row per user and ``event_date`` in the user's blocks, with the masks shifted to that date.

    Bit 0 is the date itself and bit ``n`` is ``n`` days later, up to ``lookahead``. Aggregate by date
    in the next step so that the exploded rows are never shuffled or materialized.
    """
    position = explode(sequence(lit(0), lit(days_per_block(lookahead) - 1)))
    return (
        build_activity_masks(user_days, lookahead, **flags)
        .withColumn("position", position)
        .selectExpr(
            "user_id",
            "date_from_unix_date(first_day + position) AS event_date",
            *(f"shiftright({name}, position) AS {name}" for name in flags),
        )
    )


def is_active_on_all(mask: str, *offsets: int) -> Column:
    """Check whether the bits at all ``offsets`` are set."""
    bits = sum({1 << offset for offset in offsets})
    return expr(f"{mask} & {bits} = {bits}")


def is_active_within(mask: str, first: int, last: int) -> Column:
    """Check whether any bit is set from offset ``first`` to ``last``, inclusive."""
    return expr(f"{mask} & {(1 << last + 1) - (1 << first)} != 0")
