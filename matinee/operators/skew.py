"""Hot key detection and skew-aware joins.

Sampling only affects how rows are partitioned. Every row is processed, and results do not depend on the sample.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

from matinee.runtime import parallelism

# Session config for the minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS_SETTING = "spark.matinee.skew.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 10_000

_SLICES_PER_TASK = 4
_MIN_SLICES = 8
# Together these cap the sample at about 164,000 rows, regardless of input size.
_MAX_SLICES = 8_192
_SAMPLES_PER_SLICE = 20

# Maximum Bloom filter size in 64-bit words. The false positive rate is 2% at ten million keys and
# about 40% at MAX_BLOOM_KEYS.
_BLOOM_WORDS = 2**21
MAX_BLOOM_KEYS = 60_000_000

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class HotKeys:
    """Detect the hot keys in ``rows`` and the range boundaries at which to split them.

    A sample sorted by key and ``order`` gives the boundaries of roughly equal slices, a few per task. A key is
    hot if it contains at least two boundaries. The input is counted first unless ``row_count`` is provided.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        row_count: int | None = None,
    ):
        self._keys = list(keys)
        sort_keys_df = rows.select(*keys, *order)
        self._schema = ArrayType(sort_keys_df.schema)
        boundaries = _sample_evenly(
            sort_keys_df, keys, rows.count() if row_count is None else row_count
        )
        self._cuts_per_key = {
            key: n
            for key, n in Counter(boundary["key"] for boundary in boundaries).items()
            if n > 1
        }
        self._cuts = [
            boundary["row"]
            for boundary in boundaries
            if boundary["key"] in self._cuts_per_key
        ]

    def __bool__(self) -> bool:
        return bool(self._cuts)

    @property
    def cut_count(self) -> int:
        """The total number of slice boundaries across all hot keys."""
        return len(self._cuts)

    @property
    def has_hot_copies(self) -> bool:
        """Whether a row has enough duplicates to span consecutive boundaries, which range splitting cannot balance."""
        return any(first == second for first, second in pairwise(self._cuts))

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self._keys).isin(list(self._cuts_per_key))

    def cuts(self) -> Column:
        """Return the slice boundaries as a sorted constant array. Each boundary is an actual input row."""
        return from_json(
            lit(json.dumps(self._cuts)), self._schema, _LOSSLESS_JSON_OPTIONS
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key if no key is hot, so later steps by key or finer groups avoid a shuffle."""
        return rows if self else rows.repartition(*self._keys)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``lookup_df``, salting the detected hot keys; see ``join_with_hot_keys``."""
        if not self:
            return rows.join(lookup_df, self._keys, how)
        return join_with_hot_keys(
            rows,
            lookup_df,
            self._keys,
            self.is_hot(),
            max(self._cuts_per_key.values()) + 1,
            how,
        )


def _sample_evenly(rows: DataFrame, keys: Sequence[str], row_count: int) -> list[dict]:
    spark = rows.sparkSession
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    if row_count < _MIN_SLICES * min_slice_rows:
        return []
    target_slices = max(_MIN_SLICES, _SLICES_PER_TASK * parallelism(spark))
    num_slices = min(row_count // min_slice_rows, target_slices, _MAX_SLICES)
    stride = min(_SAMPLES_PER_SLICE, row_count // num_slices)

    entry = struct(struct(*rows.columns).alias("row"), xxhash64(*keys).alias("key"))
    boundaries = F.filter(
        sort_array(collect_list(entry)), lambda _, index: (index + 1) % stride == 0
    )
    sample_df = rows.sample(fraction=num_slices * stride / row_count, seed=0)
    return json.loads(
        sample_df.agg(to_json(boundaries, _LOSSLESS_JSON_OPTIONS)).first()[0]
    )


def join_with_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    ways: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, salting hot keys. ``lookup_df`` should have few rows per key.

    Rows matching ``is_hot`` are spread over ``ways`` salt buckets, and their lookup rows are replicated to each.
    ``ways`` may depend on the key. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    # The salt must be deterministic across task retries, which rules out hashing float sums and collected lists.
    # Include the input partition id so that duplicate rows are spread too.
    stable_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, StringType | IntegralType)
    ]
    salt = pmod(F.hash(*stable_cols, spark_partition_id()), lit(ways))
    salted_df = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, ways - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys in ``rows`` and salt them when joining to ``lookup_df``; see ``join_with_hot_keys``."""
    return HotKeys(rows, keys).join(rows, lookup_df, how)


def with_group_aggregate(
    rows: DataFrame,
    key: str,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    salt_by: str,
) -> DataFrame:
    """Add ``output_col`` with the sum, minimum or maximum of ``value`` over all rows with the same ``key``.

    Every key is salted by ``salt_by``, so no sampling is needed. This suits iterative algorithms, where the
    hot keys change between iterations.
    """
    num_salts = lit(_SLICES_PER_TASK * parallelism(rows.sparkSession))
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt_by), num_salts))
    partial_agg_df = salted_df.groupBy(key, "_salt").agg(
        agg_func(value).alias(output_col)
    )
    final_agg_df = partial_agg_df.withColumn(
        output_col, agg_func(col(output_col)).over(Window.partitionBy(key))
    )
    return salted_df.join(final_agg_df, [key, "_salt"]).drop("_salt")


def bloom_prefilter(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BLOOM_KEYS,
) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df``, allowing false positives, without shuffling ``rows``.

    Use this before joining a large stored table to a single batch. The keys are broadcast as a Bloom filter of
    bounded size. Above ``max_keys``, ``rows`` is returned unchanged and the downstream join does all the filtering.
    """
    if keys_df.count() > max_keys:
        return rows
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"{hash_sql} & {_BLOOM_WORDS - 1}")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, shiftright({hash_sql}, {shift}) & 63)"
            for shift in (32, 40, 48)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")
