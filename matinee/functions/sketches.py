"""Mergeable, bounded-size sketches for counting distinct users."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

# 2^16 HyperLogLog registers take at most 64 KB and have a standard error of 0.4%.
DAILY_PRECISION = 16

# A theta sketch with 2^17 retained hashes takes 1 to 2 MB, is exact up to that many users and supports intersection.
SET_PRECISION = 17


def _user_hash() -> Column:
    # Hash the id first: sketches ignore empty strings, but an empty id is a valid user.
    return xxhash64("user_id")


def user_counter(
    precision: int = DAILY_PRECISION, among: Column | None = None
) -> Column:
    """Aggregate ``user_id`` into a HyperLogLog sketch for ``hll_union_agg``, optionally filtered by ``among``."""
    return hll_sketch_agg(
        _user_hash() if among is None else when(among, _user_hash()), precision
    )


def build_user_sketch(precision: int = SET_PRECISION) -> Column:
    """Aggregate ``user_id`` into a theta sketch."""
    return theta_sketch_agg(_user_hash(), precision)


def estimate_user_overlap(left: Column | str, right: Column | str) -> Column:
    """Estimate the number of users in the intersection of two theta sketches."""
    return theta_sketch_estimate(theta_intersection(left, right))
