"""Top-k rankings and exact medians that never collect a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    floor,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
)

_BLOCK_BITS = 16


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark plans this as a window group limit: each task keeps only its local top rows before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def top_overall(df: DataFrame, count_col: str, name_col: str, k: int) -> DataFrame:
    """Return the top ``k`` names by ``count_col``, with their 1-based rank in ``place``.

    Ties are broken by ``name_col`` in ascending order.
    """
    top_rows = df.orderBy(desc(count_col), name_col).limit(k)
    ranking = sort_array(collect_list(struct(-col(count_col), name_col, count_col)))
    return (
        top_rows.agg(ranking.alias("chart"))
        .select(posexplode("chart").alias("index", "leader"))
        .select(
            (col("index") + 1).alias("place"),
            f"leader.{name_col}",
            f"leader.{count_col}",
        )
    )


def medians(histogram: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group from a histogram of integer values and their ``count``.

    Values are first counted in blocks of 65,536 to locate the two middle ranks. Only the blocks containing
    those ranks are then scanned value by value, so ``histogram`` is read twice.
    """
    count = col("count")
    preceding = col("_before")
    group_size = col("_size")
    contains_median = (preceding < floor(group_size / 2) + 1) & (
        preceding + count >= floor((group_size + 1) / 2)
    )

    def count_preceding(window: Window) -> Column:
        return (
            F.sum(count).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - count
        )

    values = histogram.filter(col(value_col).isNotNull()).withColumn(
        "_block", shiftright(value_col, _BLOCK_BITS)
    )
    by_group = Window.partitionBy(*keys)
    median_blocks = (
        values.groupBy(*keys, "_block")
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {
                "_before": count_preceding(by_group.orderBy("_block")),
                "_size": F.sum(count).over(by_group),
            }
        )
        .filter(contains_median)
        .drop("count")
    )
    return (
        values.join(median_blocks, [*keys, "_block"])
        .withColumn(
            "_before",
            preceding
            + count_preceding(Window.partitionBy(*keys, "_block").orderBy(value_col)),
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
