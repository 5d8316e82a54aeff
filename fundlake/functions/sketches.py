"""Mergeable sketches for groups where exact counts are too expensive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2 ** 14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate: build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch does not support doubles and ignores empty strings.
    """
    value = col(f"`{column}`")
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)
