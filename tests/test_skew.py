"""Tests that skew handling splits hot keys without changing results."""

import random
from collections import Counter
from itertools import accumulate, groupby
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from matinee.operators.ranking import medians
from matinee.operators.skew import (
    HotKeys,
    bloom_prefilter,
    salted_join,
    with_group_aggregate,
)
from matinee.operators.timelines import Timelines
from tests.support import make_df, collect_normalized_rows

SCHEMA = "key string, time long, tag string"


def make_skewed_rows(copies):
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None] * 3 + ["", "a", "b"]
    rows = [
        (rng.choice(keys), rng.randrange(-50, 50), rng.choice([None, "", "x"]))
        for _ in range(600)
    ]
    return rows + [("hot", 7, "x")] * copies


def nulls_first(row):
    return [(value is not None, value) for value in row]


def group_by_key(rows):
    return [
        list(group)
        for _, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0])
    ]


@pytest.fixture(params=["whole", "sliced", "sliced with hot copies"])
def case(request, spark, slicing_spark):
    rows = make_skewed_rows(copies=300 if "copies" in request.param else 0)
    session = spark if request.param == "whole" else slicing_spark
    return rows, Timelines(make_df(session, rows, SCHEMA), ["key"], ["time", "tag"])


def with_lag_and_row_number(rows):
    """Yield each row with the previous row's sort columns and its 1-based row number, partitioned by key."""
    for group in group_by_key(rows):
        for index, row in enumerate(group):
            yield *row, group[index - 1][1:] if index else (None, None), index + 1


def test_row_numbers_and_lag_values_match_python_sort(case):
    rows, timelines = case
    assert Counter(map(tuple, timelines.numbered().collect())) == Counter(
        with_lag_and_row_number(rows)
    )


def test_distinct_computes_lag_over_deduplicated_rows(case):
    rows, timelines = case
    result = timelines.distinct().drop("is_first", "copies", "slice").collect()
    assert Counter(map(tuple, result)) == Counter(
        row[:-1] for row in with_lag_and_row_number(set(rows))
    )


def test_running_totals_accumulate_across_slices(case):
    rows, timelines = case
    expected = [
        (*row, total)
        for group in group_by_key(set(rows))
        for row, total in zip(
            group, accumulate(time for _, time, _ in group), strict=True
        )
    ]
    is_first = ~timelines.is_repeat()
    result = timelines.running("total", when(is_first, col("time"))).filter(is_first)
    assert Counter(
        map(tuple, result.select("key", "time", "tag", "total").collect())
    ) == Counter(expected)


@pytest.mark.parametrize(
    "time_of_hot_key", ["id", "7"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_is_split_across_window_partitions(spark, time_of_hot_key):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key",
        f"if(id % 3 = 0, {time_of_hot_key}, id) AS time",
    )
    timelines = Timelines(df, ["key"], ["time"])
    assert (
        timelines.rows.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
        < 25_000
    )
    row_number_stats = (
        timelines.numbered()
        .filter("key = -1")
        .selectExpr("count(*)", "count(DISTINCT step)", "max(step)")
    )
    assert tuple(row_number_stats.first()) == (100_000,) * 3


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not HotKeys(spark.range(300_000).selectExpr("id % 1000 AS key"), ["key"])


def test_constant_key_produces_global_row_numbers(slicing_spark):
    single_key_df = slicing_spark.range(500).selectExpr("0 AS key", "-id AS value")
    result = (
        Timelines(single_key_df, ["key"], ["value"]).numbered().select("value", "step")
    )
    assert collect_normalized_rows(result) == [
        (row_number - 500, row_number) for row_number in range(1, 501)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(slicing_spark, how):
    skewed_df = make_df(slicing_spark, make_skewed_rows(copies=300), SCHEMA)
    lookup_df = make_df(
        slicing_spark,
        [("hot", 1), ("hot", 2), ("", 3), (None, 4), ("unused", 5)],
        "key string, value int",
    )
    assert collect_normalized_rows(
        salted_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_normalized_rows(skewed_df.join(lookup_df, "key", how))


def test_group_aggregate_is_added_to_every_row(spark):
    df = spark.range(1_000).selectExpr("id", "least(id, 2) AS key")
    result = with_group_aggregate(df, "key", "total", F.sum, col("id"), "id").select(
        "id", "total"
    )
    assert collect_normalized_rows(result) == [
        (0, 0),
        (1, 1),
        *((row_id, sum(range(2, 1_000))) for row_id in range(2, 1_000)),
    ]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(200_000), spark.range(0, 200_000, 10), ["id"]
        ).collect()
    }
    assert candidate_ids >= set(range(0, 200_000, 10))
    assert len(candidate_ids) < 20_100


def test_bloom_prefilter_is_skipped_above_max_keys(spark):
    df = spark.range(100)
    assert bloom_prefilter(df, spark.range(11), ["id"], max_keys=10) is df


def test_medians_are_exact_across_blocks(spark):
    rng = random.Random(4)
    boundary_values = [-(2**31), -65_537, -1, 0, 5, 65_535, 65_536, 2**31 - 1]
    groups = {
        key: rng.choices(boundary_values, k=rng.randint(1, 8)) for key in range(200)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    histogram = (
        make_df(spark, rows, "key int, value int").groupBy("key", "value").count()
    )
    assert collect_normalized_rows(medians(histogram, ["key"], "value")) == [
        (key, median(values)) for key, values in groups.items()
    ]
